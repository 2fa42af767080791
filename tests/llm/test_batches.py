"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from tests.llm.corpora import create_corpus_df
from tracklake.llm.frames import BATCH_BYTES, limit_arrow_batch_size
from tracklake.llm.text_dedup import find_near_duplicates


def test_find_near_duplicates_limits_session_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    find_near_duplicates(create_corpus_df(session, ["one text", "one text"]))
    texts_df = session.range(3000, numPartitions=1).select(repeat(lit("word "), 2000))
    max_bytes = (
        texts_df.mapInArrow(get_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )
    assert max_bytes <= 1.01 * BATCH_BYTES


def test_existing_batch_size_limit_is_preserved(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "1000"
