"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes
the full output of the previous one. Results are materialized between stages, so losing an executor
only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm.decontamination import drop_contaminated
from tracklake.llm.frames import limit_arrow_batch_size
from tracklake.llm.mixing import fit_mixture, apply_mixture
from tracklake.llm.plans import (
    MIX_BUDGET,
    MOST_COPIES,
    SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_FOLDS,
)
from tracklake.llm.scratch import ScratchDir
from tracklake.llm.sharding import assign_shards, write_shards
from tracklake.llm.tables import read_corpus_table, read_training_labels
from tracklake.llm.text_dedup import drop_near_duplicates
from tracklake.llm.toxicity import drop_toxic, fit_toxicity
from tracklake.session import build_session
from tracklake.sources.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic."""
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, TOXICITY_FOLDS))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return apply_mixture(
        docs, fit_mixture(docs, SOURCE_WEIGHTS, MIX_BUDGET, MOST_COPIES)
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within it; copies of a document go to the same shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the written shards as a DataFrame.

    ``output_dir`` must not exist yet; it defaults to a new directory under ``spark.checkpoint.dir``.
    Null and empty texts pass every filter, extra columns are preserved, and an empty corpus
    produces no rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "shards")
    *upstream_stages, (_, sharding_stage) = STAGES
    with ScratchDir(spark, "corpus") as scratch:
        docs, previous_outputs = read_corpus_table(spark, data_dir, "documents"), []
        for name, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, data_dir), name)
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        sharded_df = sharding_stage(spark, docs, data_dir)
        write_shards(sharded_df, output_dir)
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .to(sharded_df.schema.toNullable())
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
