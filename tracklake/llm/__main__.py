"""Command-line interface for the corpus jobs: ``python -m tracklake.llm COMMAND``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.errors import TracklakeError
from tracklake.llm.language_model import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tracklake.llm.plans import REPORTS
from tracklake.llm.secret_scan import (
    infer_grammars,
    label_credentials,
    redact_secrets,
    with_secrets,
)
from tracklake.session import build_session
from tracklake.sources import storage

_REPORTS = {report.__name__: report for report in REPORTS}
_ARGUMENTS = {
    "name": {
        "help": f"one of {', '.join(_REPORTS)}",
        "choices": _REPORTS,
        "metavar": "name",
    },
    "data_dir": {"help": "folder with the Parquet tables"},
    "documents": {"help": "Parquet table of doc_id and text"},
    "model": {"help": "shared folder of the language model"},
    "output": {"help": "new folder for the resulting Parquet table"},
    "--order": {"type": int, "default": 3, "help": "length of the longest n-grams"},
    "--credentials": {
        "help": "Parquet table of format and value with further examples"
    },
}


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made reports on a folder of tables."""
    _REPORTS[args.name](spark, args.data_dir).write.parquet(args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train an n-gram language model on all documents."""
    train_language_model(_read_table(spark, args.documents), args.model, args.order)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score documents with a trained language model."""
    model = load_language_model(spark, args.model)
    score_documents(_read_table(spark, args.documents), model).write.parquet(
        args.output
    )


def _redact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy documents with their credentials replaced."""
    docs = _read_table(spark, args.documents)
    examples = label_credentials(docs)
    if args.credentials:
        examples = examples.union(
            _read_table(spark, args.credentials).select(examples.columns)
        )
    scanned = with_secrets(docs, infer_grammars(examples))
    redacted = scanned.withColumn("text", redact_secrets(col("text"), col("secrets")))
    redacted.drop("secrets").write.parquet(args.output)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(storage.require_path(spark, path, "the table"))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``. Return exit status 1 if its input is missing or invalid."""
    parser = argparse.ArgumentParser(prog="tracklake.llm")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable[..., None], *arguments: str) -> None:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])

    add_command("report", _report, "name", "data_dir", "output")
    add_command("train", _train, "documents", "model", "--order")
    add_command("score", _score, "documents", "model", "output")
    add_command("redact", _redact, "documents", "output", "--credentials")
    args = parser.parse_args(argv)
    try:
        args.job(build_session(f"tracklake.llm {args.command}"), args)
    except TracklakeError as error:
        print(f"tracklake.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
