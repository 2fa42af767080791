"""Cluster near-duplicate texts using bottom-k MinHash sketches.

1. Sketch each document by its smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index of sketch values to find overlapping sketches. Near duplicates share
   enough values that each document only needs indexing under its rarest ones (prefix filtering),
   which skips boilerplate. Posting lists with the same minimum ID merge into one candidate group.
3. Within each group, estimate a pair's similarity from the sketch of its union and verify it on the
   full sets. Tasks emit only enough edges to connect the documents, never all pairs.
4. Split large groups into slices that share a few anchor documents, which connect the large
   components (the ``family`` column). Only documents that share enough shingles with other
   components to reach the threshold are then compared across slices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tracklake.llm.components import connected_components
from tracklake.llm.frames import (
    Columns,
    filter_by_ids,
    limit_arrow_batch_size,
    map_partition_groups,
    make_text_udf,
    with_struct_fields,
)
from tracklake.llm.kernels.arrays import flatten, lengths_to_offsets, to_list_array
from tracklake.llm.kernels.sketches import Similarity, link_sets
from tracklake.llm.kernels.words import shingle_sets
from tracklake.llm.scratch import ScratchDir
from tracklake.operators.frames import skew_join
from tracklake.sources.workspace import materialize

_NUM_ANCHORS = 8

# When sizing slices, each document counts as at least this many shingles.
_MIN_MEMBER_COST = 512


@dataclass(frozen=True)
class DedupSettings:
    """Similarity and sizing settings for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
        sketch_size: hashes kept per document. Larger sketches give fewer candidates, not more edges.
        slice_shingles: approximate number of shingles per slice of a candidate group.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    sketch_size: int = 128
    slice_shingles: int = 2**19


DEFAULT_SETTINGS = DedupSettings()


def find_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are compared as 64-bit
    hashes. Each connected component is identified by its smallest ID, and that document is kept. A
    text shorter than a shingle counts as one shingle. Rows with a null text, no words or a null ID
    match nothing and are kept. Duplicate input rows produce duplicate output rows. Different texts
    with the same ID are treated as one document with all of their edges. Other columns are ignored.

    ``docs`` is read twice and must be deterministic. The batch size set by
    ``limit_arrow_batch_size`` remains in effect on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    similarity = Similarity(settings.threshold, settings.sketch_size)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        sketch_udf = make_text_udf(
            partial(_compute_sketches, settings),
            "size bigint, digest binary, sketch array<bigint>",
        )
        sketches = scratch.store(
            with_struct_fields(texts, sketch_udf("text")).drop("text"), "sketches"
        )
        valid = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
        distinct = scratch.store(_deduplicate_sketches(valid), "distinct")
        canonical_ids = distinct.select("digest", col("doc_id").alias("node"))
        members = _assign_slices(
            _build_candidate_groups(distinct, similarity, scratch), settings, scratch
        )
        doc_shingles = _compute_member_shingles(texts, members, settings, scratch)

        edges = _find_edges_in_tiles(
            _build_intra_slice_tiles(members), doc_shingles, similarity
        )
        roots = connected_components(
            edges.union(_link_repeated_ids(valid, canonical_ids, scratch)), scratch
        )
        roots = _merge_components_across_slices(
            members, roots, doc_shingles, similarity, scratch
        )

        join_key = when(col("doc_id").isNotNull(), col("digest")).alias("digest")
        result = sketches.select("doc_id", col("size").alias("n_shingles"), join_key)
        result = skew_join(
            result, canonical_ids.join(roots, "node", "left"), "digest", "left"
        )
        component = coalesce("root", "node", "doc_id").alias("component_id")
        is_canonical = component.eqNullSafe(col("doc_id")).alias("kept")
        return materialize(
            result.select("doc_id", "n_shingles", component, is_canonical)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, unchanged, without duplicate rows."""
    components = find_near_duplicates(docs, settings).filter(col("doc_id").isNotNull())
    id_stats = components.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("rows")
    )
    id_stats = materialize(id_stats.filter(~col("kept") | (col("rows") > 1)))
    unique_docs = filter_by_ids(docs, id_stats.select("doc_id"), "anti")
    repeated_ids = id_stats.filter("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    by_digest = sketches.groupBy("digest", "size")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch")
    )


def _link_repeated_ids(
    sketches: DataFrame, canonical_ids: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return edges from each ID with multiple shingle sets to each set's canonical document."""
    digest_hash = xxhash64("digest")
    ids = sketches.groupBy("doc_id").agg(
        (F.min(digest_hash) != F.max(digest_hash)).alias("varies")
    )
    conflicting_ids = scratch.store(ids.filter("varies").select("doc_id"), "varying")
    versions = (
        filter_by_ids(sketches, conflicting_ids, "semi")
        .select("doc_id", "digest")
        .distinct()
    )
    return skew_join(versions, canonical_ids, "digest").select("doc_id", "node")


def _build_candidate_groups(
    sketches: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``size`` rows such that near duplicates share a leader.

    Uses prefix filtering: if two sketches share ``min_overlap`` values, the rarest shared value is
    not among the ``min_overlap - 1`` most frequent of either. Values that occur in only one sketch
    are dropped first.
    """
    postings = sketches.select("doc_id", "size", explode("sketch").alias("value"))
    value_stats = postings.groupBy("value").agg(
        count("*").alias("n"), F.min("doc_id").alias("leader")
    )
    value_stats = scratch.store(value_stats.filter(col("n") > 1), "lists")
    sorted_leaders = sort_array(collect_list(struct("n", "value", "leader")))["leader"]
    doc_leaders = (
        postings.join(value_stats, "value")
        .groupBy("doc_id", "size")
        .agg(sorted_leaders.alias("lists"))
    )
    sketch_length = least("size", lit(similarity.size))
    min_overlap = ceil(sketch_length * similarity.least_shared / similarity.size)
    prefix = F.slice("lists", 1, greatest(size("lists") - min_overlap + 1, lit(0)))
    members = doc_leaders.select(
        explode(array_distinct(prefix)).alias("leader"), "doc_id", "size"
    )
    return scratch.store(members, "neighbourhoods")


def _assign_slices(
    members: DataFrame, settings: DedupSettings, scratch: ScratchDir
) -> DataFrame:
    """Add each member's ``slice``, its group's number of ``slices``, and an ``is_anchor`` flag."""
    num_slices = least(
        ceil(F.sum(_member_cost()) / settings.slice_shingles), count("*")
    )
    totals = members.groupBy("leader").agg(
        count("*").alias("members"), num_slices.alias("slices")
    )
    with_totals = skew_join(members, totals.filter(col("members") > 1), "leader")
    is_anchor = pmod(xxhash64("doc_id", "leader"), col("members")) < _NUM_ANCHORS
    slice_columns = {
        "slice": pmod(xxhash64("doc_id"), col("slices")),
        "is_anchor": is_anchor,
    }
    return scratch.store(
        with_totals.withColumns(slice_columns).drop("members"), "members"
    )


def _compute_member_shingles(
    texts: DataFrame, members: DataFrame, settings: DedupSettings, scratch: ScratchDir
) -> DataFrame:
    """Compute members' ``shingles``, deduplicated so that repeated rows do not skew one tile."""
    shingle_udf = make_text_udf(
        partial(_compute_shingles, settings), "shingles array<bigint>"
    )
    ids = scratch.store(members.select("doc_id").distinct(), "candidates")
    candidates = with_struct_fields(
        filter_by_ids(texts, ids, "semi"), shingle_udf("text")
    )
    doc_shingles = scratch.store(candidates.drop("text"), "sets")
    return (
        doc_shingles
        if doc_shingles.count() == ids.count()
        else scratch.store(doc_shingles.distinct(), "single-sets")
    )


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice from its members and the anchors, each as a singleton component."""
    all_slices = sequence(lit(0), col("slices") - 1)
    tile_ids = when(col("is_anchor"), all_slices).otherwise(array("slice"))
    return _assign_to_tiles(
        members.withColumn("family", col("doc_id")), tile_ids, is_probe=True
    )


def _merge_components_across_slices(
    members: DataFrame,
    roots: DataFrame,
    doc_shingles: DataFrame,
    similarity: Similarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``roots`` after merging components that are connected by a cross-slice edge."""
    sliced = members.filter(col("slices") > 1)
    if not sliced.count():
        return roots
    sliced = sliced.join(roots.toDF("doc_id", "family"), "doc_id", "left")
    sliced = scratch.store(
        sliced.withColumn("family", coalesce("family", "doc_id")), "families"
    )
    tiles = _build_cross_slice_tiles(
        _find_linkable_members(sliced, doc_shingles, similarity, scratch)
    )
    edges = scratch.store(
        _find_edges_in_tiles(tiles, doc_shingles, similarity), "links"
    )
    return connected_components(roots.union(edges), scratch) if edges.count() else roots


def _find_linkable_members(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: Similarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return members that could match a document in another component.

    The ``main`` column identifies the largest component in each member's candidate group.
    """
    members = scratch.store(
        members.join(_count_shared_shingles(members, doc_shingles, scratch), "doc_id"),
        "sliced",
    )
    min_size = F.min("size").alias("size")
    component_stats = members.groupBy("leader", "family").agg(
        count("*").alias("n"), min_size
    )
    largest_component = max_by("family", struct("n", "family")).alias("main")
    group_stats = component_stats.groupBy("leader").agg(
        largest_component, min_size.alias("smallest")
    )
    # Jaccard upper bound: assume the smallest possible match that contains every shareable shingle.
    min_union = col("size") + greatest("smallest", "shareable") - col("shareable")
    threshold = similarity.threshold
    can_link = (
        threshold.denominator * col("shareable") >= threshold.numerator * min_union
    )
    return scratch.store(
        skew_join(members, group_stats, "leader").filter(can_link), "linkable"
    )


def _count_shared_shingles(
    members: DataFrame, doc_shingles: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Count each member's shingles that also occur in another component, omitting zero counts."""
    member_shingles = doc_shingles.join(
        members.select("doc_id", "family").distinct(), "doc_id"
    )
    shingles = member_shingles.select(
        "doc_id", "family", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("family") != F.max("family")).alias("varies")
    )
    shared = scratch.store(shingle_stats.filter("varies").select("shingle"), "shared")
    shared_occurrences = filter_by_ids(shingles, shared, "semi")
    return shared_occurrences.groupBy("doc_id").agg(count("*").alias("shareable"))


def _build_cross_slice_tiles(members: DataFrame) -> DataFrame:
    """Pair every slice with each slice-sized bucket of members outside the largest component."""
    is_outside_main = col("family") != col("main")
    num_slices = col("slices")
    num_buckets = ceil(
        F.max(num_slices)
        * F.sum(when(is_outside_main, _member_cost()))
        / F.sum(_member_cost())
    )
    bucket_counts = members.groupBy("leader").agg(num_buckets.alias("parties")).dropna()
    members = skew_join(members, bucket_counts, "leader")
    first_probe_tile = pmod(xxhash64("doc_id"), col("parties")) * num_slices
    probe_tile_ids = sequence(first_probe_tile, first_probe_tile + num_slices - 1)
    slice_tile_ids = sequence(col("slice"), col("parties") * num_slices - 1, num_slices)
    probes = _assign_to_tiles(
        members.filter(is_outside_main), probe_tile_ids, is_probe=True
    )
    return probes.union(_assign_to_tiles(members, slice_tile_ids, is_probe=False))


def _member_cost() -> Column:
    return greatest("size", lit(_MIN_MEMBER_COST))


def _assign_to_tiles(
    members: DataFrame, tile_ids: Column, *, is_probe: bool
) -> DataFrame:
    assigned = members.withColumns(
        {"tile": explode(tile_ids), "is_probe": lit(is_probe)}
    )
    return assigned.select(
        "leader", "tile", "doc_id", "family", "is_probe", "is_anchor"
    )


def _find_edges_in_tiles(
    tiles: DataFrame, doc_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between components that give the same connectivity as each tile's matches."""

    def find_edges(
        _leader: int, _tile: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        values, offsets = flatten(tile["shingles"])
        shingles = np.split(values, offsets[1:-1])
        components = tile["family"].to_numpy()
        root_indices = link_sets(
            shingles, components, tile["is_probe"].true_count, similarity
        )
        is_merged = components != components[root_indices]
        yield {
            "one": components[is_merged],
            "other": components[root_indices[is_merged]],
        }

    tile_shingles = tiles.join(doc_shingles, "doc_id").repartition("leader", "tile")
    order = [desc("is_probe"), desc("is_anchor"), "doc_id"]
    return map_partition_groups(
        tile_shingles, ["leader", "tile"], find_edges, "one bigint, other bigint", order
    )


def _compute_sketches(settings: DedupSettings, texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, settings.shingle_words)
    return {
        "size": [len(shingles) for shingles in sets],
        "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
        "sketch": _to_list_array(
            [shingles[: settings.sketch_size] for shingles in sets]
        ),
    }


def _compute_shingles(settings: DedupSettings, texts: pa.Array) -> Columns:
    return {"shingles": _to_list_array(shingle_sets(texts, settings.shingle_words))}


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )
