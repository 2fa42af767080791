"""Tests for the command-line interface. All credentials are fake."""

from tests.llm.corpora import collect_by_id, create_corpus_df
from tracklake.llm.__main__ import main


def run_cli(*args):
    return main(list(map(str, args)))


def test_redact_train_and_score_end_to_end(spark, tmp_path):
    raw_dir, redacted_dir, model_dir, scores_dir = (
        tmp_path / name for name in ("raw", "clean", "model", "scores")
    )
    create_corpus_df(
        spark, ["my password=made-up-1", "my password=made-up-2", None]
    ).write.parquet(str(raw_dir))
    assert run_cli("redact", raw_dir, redacted_dir) == 0
    texts = {row.text for row in spark.read.parquet(str(redacted_dir)).collect()}
    assert texts == {"my password=[SECRET]", None}

    assert run_cli("train", redacted_dir, model_dir, "--order", 2) == 0
    assert run_cli("score", raw_dir, model_dir, scores_dir) == 0
    assert collect_by_id(spark.read.parquet(str(scores_dir)))[0][1:3] == (3, 2)


def test_report_runs_by_name_and_fails_on_missing_table(
    spark, tiny_dir, tmp_path, capsys
):
    assert run_cli("report", "shard_placement", tiny_dir, tmp_path / "placed") == 0
    assert "slot" in spark.read.parquet(str(tmp_path / "placed")).columns
    assert run_cli("report", "shard_placement", tmp_path, tmp_path / "other") == 1
    assert "Cannot find the table documents" in capsys.readouterr().err
