"""Train an n-gram language model on a full corpus and score documents with it.

N-grams are not pruned, so the model grows with the corpus and is never broadcast. It is a single
trie whose subtrees are partitioned across shard files. Only the few hot prefixes (stored as
``crown``), which are too frequent for one shard, are shared by all tasks. In both training and
scoring, a document block sends each shard its distinct windows as one small prefix tree, at about
three bytes per token.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from tracklake.errors import UnusableInputError
from tracklake.llm.array_files import ArrayFolder, array_folder
from tracklake.llm.frames import (
    Columns,
    iter_chunks,
    map_packed_rows,
    map_partition_groups,
)
from tracklake.llm.kernels.arrays import (
    find_in_sorted,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from tracklake.llm.kernels.forests import (
    Forest,
    extend_hashes,
    build_forest,
    sliding_windows,
)
from tracklake.llm.kernels.ngram_trie import (
    PROBABILITIES,
    HotPrefixes,
    Trie,
    build_levels,
    hot_prefix_partial_counts,
)
from tracklake.llm.kernels.varints import pack, unpack
from tracklake.llm.kernels.words import from_binary, to_binary
from tracklake.llm.scratch import ScratchDir
from tracklake.llm.vocabulary import (
    Vocabulary,
    build_vocabulary,
    encode_blocks,
    read_block,
    store_blocks,
)
from tracklake.operators.frames import union_by_name
from tracklake.session import get_parallelism
from tracklake.sources import storage
from tracklake.sources.workspace import materialize

ORDER, DISCOUNT = 3, 0.9
SHARD_TOKENS = 2**20
BLOCK_BYTES = 6 * 2**20
MAX_SHARDS = 2**17

# A prefix is hot if it starts at least this many sampled windows, relative to the average sample
# size per shard. This gives at most about eight hot prefixes of each length per shard.
_SAMPLED_IN_CROWN, _SAMPLED_PER_SHARD = 32, 256

_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Files and metadata of a trained model.

    Attributes:
        tokens: the number of training tokens, including one end token per text.
        filled: the IDs of the non-empty trie shards.
    """

    vocabulary: Vocabulary
    order: int
    discount: float
    tokens: int
    filled: frozenset[int]

    def open_shard(self, shard: int) -> Trie:
        """Open a memory-mapped trie shard."""
        folder = self.vocabulary.folder
        empty = np.arange(0)
        hot_prefixes = HotPrefixes(**folder.open("crown"))
        if shard in self.filled:
            return Trie(folder.open(f"trie-{shard}"), hot_prefixes, self.discount)
        empty_forest = Forest([empty] * self.order, [empty] * self.order)
        return Trie(
            build_levels(empty_forest, empty, hot_prefixes, self.discount),
            hot_prefixes,
            self.discount,
        )


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count all n-grams of ``docs`` up to ``order``, and store the model in a new shared folder.

    Absolute discounting moves ``discount`` from each n-gram's count to the lower-order model;
    unigrams use add-one smoothing. A null or empty text yields only an end token, and duplicate
    rows are all counted. A model trained on no documents assigns every token probability 1.

    ``shard_tokens`` and ``block_bytes`` control task size and do not affect the probabilities.
    A task needs about 200 bytes of memory per token in its shard or block.
    """
    with ScratchDir(docs.sparkSession, "language-model") as scratch:
        return _train(
            docs, folder, scratch, order, discount, shard_tokens, block_bytes
        )[0]


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a complete model that ``train_language_model`` wrote to ``folder``."""
    path = storage.require_path(
        spark, f"{folder}/{_METADATA_FILE}", "a complete language model"
    )
    metadata = storage.read_json(spark, path)
    files = array_folder(spark, folder)
    vocabulary = Vocabulary(
        files, metadata["shards"], frozenset(metadata["word_shards"]), metadata["words"]
    )
    params = metadata["order"], metadata["discount"], metadata["tokens"]
    return LanguageModel(vocabulary, *params, frozenset(metadata["trie_shards"]))


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    The result also has ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in
    training), ``unigram_score`` (the score under the add-one unigram model) and ``perplexity``.

    A null or empty text yields only an end token. Every row gets its own result, even with a null
    or duplicate ID. Other columns are ignored.
    """
    with ScratchDir(docs.sparkSession, "language-scores") as scratch:
        encoded = encode_blocks(
            store_blocks(docs, block_bytes, scratch), model.vocabulary, scratch
        )
        return _score(encoded, model, scratch)


def train_and_score(
    train_docs: DataFrame,
    held_out_docs: DataFrame,
    folder: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """Train on ``train_docs`` and return the model and the scores for both sets of documents.

    Equivalent to ``train_language_model`` followed by ``score_documents``, but each text is
    tokenized and looked up in the vocabulary only once.
    """
    with ScratchDir(train_docs.sparkSession, "language-model") as scratch:
        model, train_encoded = _train(
            train_docs, folder, scratch, order, discount, shard_tokens, block_bytes
        )
        blocks = store_blocks(held_out_docs, block_bytes, scratch)
        held_out_encoded = encode_blocks(blocks, model.vocabulary, scratch)
        renumbered = held_out_encoded.withColumn("block", -1 - col("block"))
        return model, _score(train_encoded.unionByName(renumbered), model, scratch)


def _train(
    docs: DataFrame,
    folder: str,
    scratch: ScratchDir,
    order: int,
    discount: float,
    shard_tokens: int,
    block_bytes: int,
) -> tuple[LanguageModel, DataFrame]:
    """Train and save a model. Return it and the encoded blocks, valid until ``scratch`` exits."""
    spark = docs.sparkSession
    if order < 2 or not 0 < discount < 1:
        raise UnusableInputError(
            "The order must be at least 2, and the discount between 0 and 1"
        )
    if storage.list_names(spark, folder):
        raise UnusableInputError(
            f"{folder} is not empty; a model needs a folder of its own"
        )
    files = array_folder(spark, storage.ensure_folder(spark, folder))

    blocks = store_blocks(docs, block_bytes, scratch)
    lengths = blocks.select(explode("lengths").alias("words"))
    num_tokens = lengths.agg(F.sum(col("words") + 1)).first()[0] or 0
    num_shards = min(
        max(get_parallelism(spark), num_tokens // shard_tokens), MAX_SHARDS
    )
    vocabulary = build_vocabulary(blocks, files, num_shards, scratch)
    encoded = encode_blocks(blocks, vocabulary, scratch)

    downsample_factor = num_tokens // (num_shards * _SAMPLED_PER_SHARD) + 1
    hot_hashes, context_hashes = _find_hot_prefixes(encoded, order, downsample_factor)
    trees = scratch.store(
        _count_windows(encoded, order, hot_hashes, num_shards), "trees"
    )
    files.save(
        "crown", asdict(_aggregate_hot_prefixes(trees, hot_hashes, context_hashes))
    )
    write_trie = partial(_write_trie, files, order, discount)
    non_empty_shards = [
        row.shard for row in map_packed_rows(trees, write_trie, "shard int").collect()
    ]
    scratch.discard(trees)

    metadata = {
        "order": order,
        "discount": discount,
        "tokens": num_tokens,
        "words": vocabulary.words,
        "shards": num_shards,
        "word_shards": sorted(vocabulary.filled),
        "trie_shards": sorted(non_empty_shards),
    }
    storage.write_json(spark, f"{folder}/{_METADATA_FILE}", metadata)
    return load_language_model(spark, folder), encoded


def _score(encoded: DataFrame, model: LanguageModel, scratch: ScratchDir) -> DataFrame:
    key_schema = "block bigint, shard int"
    requests = map_packed_rows(
        encoded,
        partial(_build_lookup_requests, model),
        f"{key_schema}, {_levels_schema(model.order)}",
    )
    # Any task can open any shard, so Spark is free to split the requests for a skewed shard.
    requests = requests.hint("rebalance", "shard")
    code_fields = (
        f"backoffs_{level} binary, shares_{level + 1} binary"
        for level in range(model.order - 1)
    )
    schema = f"{key_schema}, counts_0 binary, {', '.join(code_fields)}"
    responses = map_partition_groups(
        requests, ["shard"], partial(_look_up_in_shard, model), schema
    )
    # Materializing the responses frees the much larger request shuffle before the next one starts.
    combined = union_by_name(
        [encoded, scratch.store(responses, "answers")]
    ).repartition("block")
    scores = map_partition_groups(
        combined,
        ["block"],
        partial(_aggregate_scores, model),
        _SCORES_SCHEMA,
        ["shard"],
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return materialize(scores.withColumn("perplexity", perplexity))


def _levels_schema(order: int) -> str:
    return ", ".join(f"level_{level} binary" for level in range(order))


def _find_hot_prefixes(
    encoded: DataFrame, order: int, downsample_factor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot prefix hashes and the hash of each prefix without its last word.

    Hot prefixes are detected from a sample of windows. Sampling affects how counts are
    partitioned, but not their values.
    """

    def sample_prefixes(block: pa.RecordBatch) -> Columns:
        ids, tokens = read_block(block)
        draws = mix64(
            np.arange(len(tokens)) + mix64(block["block"].to_numpy()).view(np.int64)
        )
        sample_indices = np.flatnonzero(draws <= (2**64 - 1) // downsample_factor)
        hashes = [np.zeros(len(sample_indices), dtype=np.int64)]
        for column in sliding_windows(ids, tokens, order)[:-1]:
            hashes.append(extend_hashes(hashes[-1], ids[column[sample_indices]]))
        return {
            "prefix": np.concatenate(hashes[1:]),
            "context": np.concatenate(hashes[:-1]),
        }

    sampled = map_packed_rows(encoded, sample_prefixes, "prefix bigint, context bigint")
    prefix_counts = sampled.groupBy("prefix", "context").count()
    hot_prefixes = (
        prefix_counts.filter(col("count") >= _SAMPLED_IN_CROWN)
        .toArrow()
        .sort_by("prefix")
    )
    return hot_prefixes["prefix"].to_numpy(), hot_prefixes["context"].to_numpy()


def _count_windows(
    encoded: DataFrame, order: int, hot_hashes: np.ndarray, num_shards: int
) -> DataFrame:
    """Return one row per shard with its tree, leaf counts and partial hot prefix counts."""

    def partition_block(block: pa.RecordBatch) -> Columns:
        shard_ids, forest, leaves = build_forest(
            *read_block(block), order, hot_hashes, num_shards
        )
        counts = pack(np.bincount(leaves), forest.tree_offsets()[-1])
        return {"shard": shard_ids, "counts": counts, **forest.packed()}

    def merge_trees(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = pa.concat_batches(list(batches))
        tree, counts = Forest.unpacked(rows, order).merged(unpack(rows["counts"]))
        fields = ["place", "count", "children"]
        partial_counts = pa.StructArray.from_arrays(
            list(hot_prefix_partial_counts(tree, counts, hot_hashes)), fields
        )
        shard_columns = {
            "shard": [shard],
            "counts": pack(counts),
            "crown": to_list_array(partial_counts, [0, len(partial_counts)]),
        }
        yield shard_columns | tree.packed()

    schema = f"shard int, counts binary, {_levels_schema(order)}"
    partitioned = map_packed_rows(encoded, partition_block, schema).repartitionById(
        num_shards, "shard"
    )
    hot_prefix_field = (
        "crown array<struct<place: bigint, count: bigint, children: bigint>>"
    )
    return map_partition_groups(
        partitioned, ["shard"], merge_trees, f"{schema}, {hot_prefix_field}"
    )


def _aggregate_hot_prefixes(
    trees: DataFrame, hot_hashes: np.ndarray, context_hashes: np.ndarray
) -> HotPrefixes:
    sums = trees.select(inline("crown")).groupBy("place").sum("count", "children")
    _, counts, child_counts = (
        column.to_numpy() for column in sums.toArrow().sort_by("place").columns
    )
    has_parent, parents = find_in_sorted(hot_hashes, context_hashes)
    context_counts = np.zeros_like(counts)
    context_counts[has_parent] = counts[parents]
    hot_child_counts = np.bincount(parents, minlength=len(hot_hashes))
    return HotPrefixes(
        hot_hashes, counts, child_counts + hot_child_counts, context_counts
    )


def _write_trie(
    files: ArrayFolder, order: int, discount: float, row: pa.RecordBatch
) -> Columns:
    tree = Forest.unpacked(row, order)
    hot_prefixes = HotPrefixes(**files.open("crown"))
    levels = build_levels(tree, unpack(row["counts"]), hot_prefixes, discount)
    files.save(f"trie-{row['shard'][0]}", levels)
    return {"shard": row["shard"]}


def _build_block_forest(
    model: LanguageModel, block: pa.RecordBatch
) -> tuple[np.ndarray, Forest, np.ndarray]:
    hot_hashes = model.vocabulary.folder.open("crown")["hashes"]
    return build_forest(
        *read_block(block), model.order, hot_hashes, model.vocabulary.shards
    )


def _build_lookup_requests(model: LanguageModel, block: pa.RecordBatch) -> Columns:
    shard_ids, forest, _ = _build_block_forest(model, block)
    block_ids = np.repeat(block["block"].to_numpy(), len(shard_ids))
    return {"block": block_ids, "shard": shard_ids, **forest.packed()}


def _look_up_in_shard(
    model: LanguageModel, shard: int, trees: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trie = model.open_shard(shard)
    for rows in iter_chunks(trees, f"level_{model.order - 1}", 2**18):
        requests = Forest.unpacked(rows, model.order)
        responses = trie.look_up(requests)
        offsets = requests.tree_offsets()
        packed = {"counts_0": pack(responses.pop("counts_0"), offsets[0])}
        for name, codes in responses.items():
            packed[name] = to_binary(codes, offsets[int(name.rpartition("_")[2])])
        yield {"block": rows["block"], "shard": rows["shard"], **packed}


def _aggregate_scores(
    model: LanguageModel, _: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Score a block's documents, rebuilding its forest to map lookup responses to windows."""
    rows = pa.concat_batches(list(batches))
    block, responses = rows[:1], rows[1:]
    _, forest, leaves = _build_block_forest(model, block)
    nodes = forest.ancestors(leaves)
    lengths = flatten(block["lengths"])[0] + 1
    starts = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(0, lengths)

    def dequantize(name: str, level: int) -> np.ndarray:
        codes = np.frombuffer(
            from_binary(responses[f"{name}_{level}"])[0], dtype=np.uint8
        )
        return PROBABILITIES.take(codes.take(nodes[level]))

    counts = np.roll(unpack(responses["counts_0"])[nodes[0]], -1)
    vocab_size = model.vocabulary.words + (model.tokens > 0)
    probs = unigram_probs = (counts + 1) / (model.tokens + vocab_size + 1)
    for context_level in range(model.order - 1):
        discounted_probs = np.roll(
            dequantize("shares", context_level + 1), context_level
        )
        backoff_weights = np.roll(dequantize("backoffs", context_level), context_level)
        probs = np.where(
            positions >= context_level,
            discounted_probs + backoff_weights * probs,
            probs,
        )
    yield {
        "doc_id": block["doc_ids"].flatten(),
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
        "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), starts),
    }
