"""Encode a corpus as blocks of word ids, using a sharded vocabulary too large for one machine.

Text is split on ASCII whitespace, with A-Z lowercased. Each word is identified by a 64-bit hash,
which also determines its shard. Within a shard, more frequent words get smaller ids. A block packs
several megabytes of documents into one row and looks up each of its distinct words once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tracklake.llm.array_files import ArrayFolder
from tracklake.llm.frames import (
    Columns,
    map_packed_rows,
    map_chunks,
    map_partition_groups,
)
from tracklake.llm.kernels.arrays import (
    find_in_sorted,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    shard_by_hash,
    to_list_array,
)
from tracklake.llm.kernels.forests import BOUNDARY
from tracklake.llm.kernels.varints import pack, unpack
from tracklake.llm.kernels.words import NON_WHITESPACE, split_words
from tracklake.llm.scratch import ScratchDir
from tracklake.operators.frames import union_by_name

_DOCUMENTS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, tokens binary"
_WORDS_SCHEMA = "hashes array<bigint>, counts binary"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary in ``folder``, with its non-empty shards (``filled``) and size (``words``)."""

    folder: ArrayFolder
    shards: int
    filled: frozenset[int]
    words: int


def store_blocks(docs: DataFrame, block_bytes: int, scratch: ScratchDir) -> DataFrame:
    """Store documents as numbered blocks whose ``tokens`` index the block's word ``hashes``."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    blocks = map_chunks(
        texts, _tokenize, f"{_DOCUMENTS_SCHEMA}, {_WORDS_SCHEMA}", block_bytes
    )
    return scratch.store(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def build_vocabulary(
    blocks: DataFrame, folder: ArrayFolder, shards: int, scratch: ScratchDir
) -> Vocabulary:
    """Assign an id to every word in ``blocks`` and write the shards to ``folder``."""

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        word_lists = pa.concat_batches(list(batches))
        hashes, inverse = np.unique(
            flatten(word_lists["hashes"])[0], return_inverse=True
        )
        frequency_order = np.argsort(
            -np.bincount(inverse, unpack(word_lists["counts"])), kind="stable"
        )
        ids = np.empty_like(frequency_order)
        ids[frequency_order] = BOUNDARY + 1 + shard + shards * np.arange(len(ids))
        folder.save(f"words-{shard}", {"hashes": hashes, "ids": ids})
        yield {"shard": [shard], "words": [len(ids)]}

    word_lists = _build_shard_word_lists(blocks, shards).repartitionById(
        shards, "shard"
    )
    shard_stats = map_partition_groups(
        word_lists, ["shard"], write_shard, "shard int, words bigint"
    )
    shard_sizes = dict(scratch.store(shard_stats, "vocabulary").collect())
    return Vocabulary(folder, shards, frozenset(shard_sizes), sum(shard_sizes.values()))


def encode_blocks(
    blocks: DataFrame, vocabulary: Vocabulary, scratch: ScratchDir
) -> DataFrame:
    """Replace stored ``blocks`` with encoded blocks whose ``tokens`` index sorted word ``ids``.

    A boundary token is inserted before each document.
    """

    def lookup_ids(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        empty_shard = {"hashes": np.arange(0), "ids": np.arange(0)}
        shard_vocab = (
            vocabulary.folder.open(f"words-{shard}")
            if shard in vocabulary.filled
            else empty_shard
        )
        for batch in batches:
            hashes, offsets = flatten(batch["hashes"])
            found, indices = find_in_sorted(shard_vocab["hashes"], hashes)
            ids = np.zeros(len(hashes), dtype=np.int64)
            ids[found] = shard_vocab["ids"][indices]
            yield {
                "block": batch["block"],
                "shard": batch["shard"],
                "ids": pack(ids, offsets),
            }

    lookup_keys = (
        _build_shard_word_lists(blocks, vocabulary.shards)
        .drop("counts")
        .repartition("shard")
    )
    lookup_results = map_partition_groups(
        lookup_keys, ["shard"], lookup_ids, "block bigint, shard int, ids binary"
    )
    combined = union_by_name(
        [blocks.drop("hashes", "counts"), lookup_results]
    ).repartition("block")
    schema = f"block bigint, {_DOCUMENTS_SCHEMA}, ids binary"
    encoded = scratch.store(
        map_partition_groups(combined, ["block"], _remap_token_ids, schema, ["shard"]),
        "encoded",
    )
    scratch.discard(blocks)
    return encoded


def read_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``ids`` and ``tokens`` of an encoded block."""
    return np.cumsum(unpack(block["ids"])), unpack(block["tokens"])


def _tokenize(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"], NON_WHITESPACE)
    dict_encoded = pa.array(words.hashes()).dictionary_encode()
    hashes, inverse = np.unique(dict_encoded.dictionary, return_inverse=True)
    arrays = {
        "doc_ids": docs["doc_id"],
        "lengths": words.counts,
        "hashes": hashes.view(np.int64),
    }
    packed = {
        name: to_list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    tokens = inverse[dict_encoded.indices.to_numpy()]
    return packed | {"tokens": pack(tokens), "counts": pack(np.bincount(tokens))}


def _build_shard_word_lists(blocks: DataFrame, shards: int) -> DataFrame:
    schema = f"block bigint, shard int, {_WORDS_SCHEMA}"
    return map_packed_rows(
        blocks.select("block", "hashes", "counts"),
        partial(_split_words_by_shard, shards),
        schema,
    )


def _split_words_by_shard(shards: int, block: pa.RecordBatch) -> Columns:
    """Split a block's words by hash range; concatenating in shard order restores the original."""
    hashes = flatten(block["hashes"])[0]
    shard_ids = shard_by_hash(hashes, shards)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(shard_starts, len(hashes))
    return {
        "block": np.repeat(block["block"].to_numpy(), len(shard_starts)),
        "shard": shard_ids[shard_starts],
        "hashes": to_list_array(hashes, offsets),
        "counts": pack(unpack(block["counts"]), offsets),
    }


def _remap_token_ids(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    block, lookup_results = rows[:1], rows[1:]
    ids, inverse = np.unique(
        np.append(unpack(lookup_results["ids"]), BOUNDARY), return_inverse=True
    )
    lengths = flatten(block["lengths"])[0]
    offsets = lengths_to_offsets(lengths + 1)
    tokens = np.full(offsets[-1], inverse[-1])
    tokens[concat_ranges(offsets[:-1] + 1, lengths)] = inverse[unpack(block["tokens"])]
    passthrough = {name: block[name] for name in ("block", "doc_ids", "lengths")}
    yield passthrough | {"tokens": pack(tokens), "ids": pack(np.diff(ids, prepend=0))}
