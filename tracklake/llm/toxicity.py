"""Score toxicity with a k-nearest-neighbours classifier using TF-IDF cosine similarity."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, struct

from tracklake.llm.frames import (
    Columns,
    map_partitions,
    sample_at_most,
    make_text_udf,
    uniform,
    with_struct_fields,
)
from tracklake.llm.kernels.arrays import flatten, to_list_array
from tracklake.llm.kernels.block_max import BlockMaxIndex, SparseRows
from tracklake.llm.kernels.words import shingle_sets
from tracklake.llm.scratch import ScratchDir
from tracklake.llm.terms import TermSpace, fit_term_space
from tracklake.operators.frames import union_by_name

THRESHOLD = 0.3

# Smoothing term in the neighbour weight, cosine / (1 - cosine + this). An exact match has weight 10.
_NEAREST_DISTANCE = 0.1

# Weight of a prior non-toxic vote, so that distant neighbours alone cannot flag a text as toxic.
_PRIOR_WEIGHT = 0.5

_DUPLICATE_SHINGLE_WORDS = 5
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)
_SCORES_SCHEMA = "toxicity double, evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples. Examples with identical vectors share one point.

    Attributes:
        examples, toxic: the total and toxic example counts for each point.
        doc_ids: the smallest document ID among each point's examples.
        calibration: intercept and slope of the logistic curve that maps votes to probabilities.
    """

    space: TermSpace
    index: BlockMaxIndex
    examples: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (-np.inf, 0.0)

    def vote(
        self, cosines: np.ndarray, example_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Return the weighted toxic fraction of the neighbours, given points sorted nearest first."""
        vote_counts = np.diff(
            np.minimum(np.cumsum(example_counts), self.neighbours), prepend=0
        )
        weights = vote_counts * cosines / (1 - cosines + _NEAREST_DISTANCE)
        return (
            weights
            @ (toxic_counts / np.maximum(example_counts, 1))
            / (weights.sum() + _PRIOR_WEIGHT)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_terms: int = 4096,
    num_neighbours: int = 9,
) -> ToxicityModel:
    """Index labelled examples and calibrate the model on their leave-one-out votes.

    Args:
        docs: the corpus. Document frequencies are computed over all of it.
        labels: ``doc_id`` and ``toxic``. A row is used if ``toxic`` is 0 or 1 and the document
            exists. A document with conflicting labels is treated as toxic.
        examples_per_label: maximum sample size per label. The sample is selected by hash and then
            deduplicated.

    If no term discriminates between toxic and non-toxic examples, the model scores every text 0.
    """
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        examples, label_counts = _sample_examples(
            docs, labels, examples_per_label, scratch
        )
        space = fit_term_space(docs, examples, max_terms)
        vectorize_udf = make_text_udf(
            partial(_vectorize_texts, space), "terms array<int>, weights array<double>"
        )
        vectors = scratch.store(
            with_struct_fields(examples, vectorize_udf("text")).drop("text"), "vectors"
        )

        table = vectors.toArrow().sort_by("doc_id")
        points, point_ids = _to_sparse_rows(table).distinct()
        model = ToxicityModel(
            space,
            BlockMaxIndex(points, len(space.idf)),
            np.bincount(point_ids),
            np.bincount(point_ids, table["label"].to_numpy()),
            table["doc_id"].to_numpy()[np.unique(point_ids, return_index=True)[1]],
            num_neighbours,
        )
        if not len(space.hashes):
            return model
        point_by_doc_id = dict(
            zip(table["doc_id"].to_pylist(), point_ids.tolist(), strict=True)
        )
        compute_votes = partial(_leave_one_out_votes, model, point_by_doc_id)
        votes = map_partitions(
            vectors, partial(map, compute_votes), "vote double, label int"
        ).toArrow()
    calibration = _calibrate(
        votes["vote"].to_numpy(), votes["label"].to_numpy(), label_counts
    )
    return replace(model, calibration=calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and the nearest examples as ``evidence``, without a shuffle.

    Each evidence entry has an example's ``doc_id``, its ``cosine`` similarity, and the ``toxic``
    fraction of the examples with that vector. Scores depend only on the text, so duplicate rows
    get the same score. Ties between examples are broken by their vectors. A text that is null or
    has no words gets no evidence and a score of 0.
    """
    return with_struct_fields(
        docs, make_text_udf(partial(_score, model), _SCORES_SCHEMA)("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity is below ``threshold``, unchanged."""
    scores = make_text_udf(partial(_score, model), _SCORES_SCHEMA)("text")
    return docs.filter(scores["toxicity"] < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int, scratch: ScratchDir
) -> tuple[DataFrame, tuple[int, int]]:
    """Return a sample (``doc_id``, ``label``, ``text``) and the total document count per label."""
    label = col("label")
    valid_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    valid_labels = valid_labels.filter(label.isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = scratch.store(
        valid_labels.groupBy("doc_id").agg(F.max(label).alias("label")), "labels"
    )
    label_counts = tuple(
        valid_labels.agg(count_if(label == 0), count_if(label == 1)).first()
    )
    sampled = union_by_name(
        sample_at_most(
            valid_labels.filter(label == value), total, max_per_label, uniform("doc_id")
        )
        for value, total in enumerate(label_counts)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")

    # Near duplicates would make all their words look discriminative. Deduplicate on the minimum
    # shingle hash, which most of them share.
    min_hash = make_text_udf(_min_shingle_hashes, "family bigint")("text")["family"]
    first = F.min(struct("text", col("doc_id").cast("bigint").alias("doc_id"))).alias(
        "first"
    )
    deduplicated = (
        texts.withColumn("family", min_hash).groupBy("label", "family").agg(first)
    )
    return (
        scratch.store(deduplicated.select("label", "first.*"), "examples"),
        label_counts,
    )


def _min_shingle_hashes(texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, _DUPLICATE_SHINGLE_WORDS)
    return {"family": [shingles[0] if len(shingles) else 0 for shingles in sets]}


def _vectorize_texts(space: TermSpace, texts: pa.Array) -> Columns:
    vectors = space.vectors(texts)
    terms = vectors.terms.astype(np.int32)
    return {
        "terms": to_list_array(terms, vectors.offsets),
        "weights": to_list_array(vectors.weights, vectors.offsets),
    }


def _to_sparse_rows(vectors: pa.Table | pa.RecordBatch) -> SparseRows:
    return SparseRows(flatten(vectors["terms"])[0], *flatten(vectors["weights"]))


def _leave_one_out_votes(
    model: ToxicityModel, point_by_doc_id: dict[int, int], rows: pa.RecordBatch
) -> Columns:
    vectors, vector_ids = _to_sparse_rows(rows).distinct()
    neighbours = [
        model.index.nearest(*vectors[i], model.neighbours + 1)
        for i in range(len(vectors))
    ]
    votes = []
    for vector_id, row in zip(
        vector_ids, rows.select(["doc_id", "label"]).to_pylist(), strict=True
    ):
        point_ids, cosines = neighbours[vector_id]
        is_self = point_ids == point_by_doc_id[row["doc_id"]]
        toxic_counts = model.toxic[point_ids] - is_self * row["label"]
        votes.append(
            model.vote(cosines, model.examples[point_ids] - is_self, toxic_counts)
        )
    return {"vote": votes, "label": rows["label"]}


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, label_counts: tuple[int, int]
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the classes to their proportions before sampling."""
    sample_counts = np.maximum(np.bincount(labels, minlength=2), 1)
    weights = (np.array(label_counts) / sum(label_counts) / sample_counts)[labels]
    targets = np.where(
        labels, 1 - 1 / (sample_counts[1] + 2), 1 / (sample_counts[0] + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefficients)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        coefficients -= step / max(1.0, np.abs(step).max() / 4)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _score(model: ToxicityModel, texts: pa.Array) -> Columns:
    vectors, vector_ids = model.space.vectors(texts).distinct()
    votes, evidence = np.zeros(len(vectors)), []
    for i in range(len(vectors)):
        point_ids, cosines = model.index.nearest(*vectors[i], model.neighbours)
        example_counts = model.examples[point_ids]
        toxic_counts = model.toxic[point_ids]
        votes[i] = model.vote(cosines, example_counts, toxic_counts)
        points = list(
            zip(
                model.doc_ids[point_ids],
                cosines,
                toxic_counts / example_counts,
                strict=True,
            )
        )
        evidence.append(
            points[: np.searchsorted(np.cumsum(example_counts), model.neighbours) + 1]
        )
    (intercept, slope), has_words = model.calibration, np.diff(vectors.offsets) > 0
    return {
        "toxicity": (has_words * _sigmoid(intercept + slope * votes))[vector_ids],
        "evidence": pa.array(evidence, pa.list_(_EVIDENCE_TYPE)).take(vector_ids),
    }
