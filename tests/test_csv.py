"""Tests for CSV parsing (against the standard library) and audits. Malformed text is synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_line,
    parse_csv_records,
    make_track,
)
from tracklake.functions import csv_text
from tracklake.jobs.audit import audit_batch_folder
from tracklake.operators.frames import create_small_dataframe

PIECES = [
    "a",
    "b",
    " ",
    '"',
    ",",
    "\n",
    "\r\n",
    "\\",
    "#",
    "\t",
    "é",
    "🎶",
    "'",
    "\n\n",
]
TINY_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "1",
}


def random_field(rng):
    text = "".join(rng.choices([*PIECES, "\r"], k=rng.choice([0, 0, 1, 2, 3, 6])))
    needs_quotes = text.startswith('"') or any(delimiter in text for delimiter in ",\n")
    if needs_quotes or rng.random() < 0.3:
        return (
            '"' + text.replace('"', '""') + '"' + rng.choice(["", "", " ", ' Y"', "\r"])
        )
    return text


def random_file(rng, num_records, max_fields=9):
    """Generate CSV with mixed line endings, bare CRs, blank lines and text after closing quotes."""
    lines = [
        ",".join(random_field(rng) for _ in range(rng.randint(1, max_fields)))
        for _ in range(num_records)
    ]
    text = "".join(rng.choice(["\n", "\r\n"]) + line for line in lines)
    return text + rng.choice(["", "\n", "\r\n"])


def write_texts(folder, texts):
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def evaluate(spark, column_fn, texts):
    df = create_small_dataframe(spark, [[text] for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_parsing_random_text_matches_standard_library(spark):
    rng = random.Random(1)
    texts = ["x" + "".join(rng.choices([*PIECES, '"', ","], k=12)) for _ in range(3000)]
    texts += ['"' + text for text in texts]
    expected = [parse_csv_records(text)[0] for text in texts]
    assert evaluate(spark, csv_text.split_fields, texts) == expected
    assert evaluate(spark, csv_text.count_fields, texts) == list(map(len, expected))
    assert evaluate(spark, csv_text.tidy_record, texts) == list(map(csv_line, expected))


def test_count_fields_handles_edge_cases(spark):
    texts = ["\na,b", "\r\na,b", "a,", 'a,"b,c\nd,e', "a,b\r\nc", " ", None]
    assert evaluate(spark, csv_text.count_fields, texts) == [0, 0, 2, 2, 2, 1, None]


def test_split_fields_handles_large_field_with_escaped_quotes(spark):
    title = 'say "hi",\n' * 200_000
    assert evaluate(spark, csv_text.split_fields, [csv_line(["1", title])]) == [
        ["1", title]
    ]


def test_strips_unicode_whitespace(spark):
    texts = ["　\t fv,a b \xa0\r\n", "vf"]
    assert evaluate(spark, csv_text.strip_white_space, texts) == ["fv,a b", "vf"]


def test_folder_audit_includes_empty_and_unexpected_files(spark, tmp_path):
    valid_record = csv_line(make_track(1, track_name="two\nlines").values())
    texts = {
        "batch_1.csv": f"{HEADER}\r\n{valid_record}\r\n\r\n{valid_record},\r\n1,2\r\n",
        "batch_2.csv": "",
        "old_batch_3.csv": HEADER.upper(),
    }
    assert_same_rows(
        audit_batch_folder(spark, write_texts(tmp_path, texts)).collect(),
        [
            ("batch_1.csv", True, True, 3, 1, 1),
            ("batch_2.csv", True, False, 0, 0, 0),
            ("old_batch_3.csv", False, False, 0, 0, 0),
        ],
    )
