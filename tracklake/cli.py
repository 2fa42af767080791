"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tracklake.errors import TracklakeError
from tracklake.jobs.adopt import import_models
from tracklake.jobs.audit import audit_batch_folder
from tracklake.jobs.chain import run_pipeline
from tracklake.jobs.compare import count_changes
from tracklake.jobs.export import export_release, verify_export
from tracklake.jobs.publish import publish_exports
from tracklake.jobs.score import score_catalogue
from tracklake.jobs.train import measure_release, train_on_batches
from tracklake.jobs.tune import tune_classifier
from tracklake.models.release import FITTED_PARTS, MODELS, load_release
from tracklake.operators.requests import deduplicate_requests
from tracklake.plans.index import all_plans
from tracklake.schema import REQUEST_SCHEMA, TRACK_SCHEMA
from tracklake.session import build_session
from tracklake.sources import storage
from tracklake.sources.commits import replace_table
from tracklake.sources.csv_folders import read_batch_files
from tracklake.sources.progress import ProgressLog
from tracklake.sources.tables import stream_requests
from tracklake.sources.topics import open_topic
from tracklake.streaming import monitors
from tracklake.streaming.batch_files import load_new_batches, retrain_on_new_batches
from tracklake.streaming.copies import store_first_sendings
from tracklake.streaming.intake import BATCH_SIZE, ingest
from tracklake.streaming.runner import await_termination
from tracklake.streaming.scoring import score_new_tracks
from tracklake.streaming.service import start_service
from tracklake.streaming.upsert import CurrentTracksTable

Arguments = argparse.Namespace

_ARGUMENTS = {
    "exports": {"help": "CSV file, or folder of them, with a header and track records"},
    "topic": {"help": "kafka://host:port/name, or a folder of Parquet messages"},
    "batches": {"help": "folder with batch_*.csv files"},
    "models": {"help": "folder with the releases of models and catalogue"},
    "next_models": {
        "help": "folder whose current release is to replace that of models"
    },
    "requests": {
        "help": "folder that files of request_id, received_at, endpoint, body land in"
    },
    "folder": {"help": "folder for the job's output and state"},
    "als": {"help": "saved ALSModel"},
    "forest": {
        "help": "saved pipeline of string indexer, vector assembler and random forest"
    },
    "kmeans": {
        "help": "saved pipeline of vector assembler, standard scaler and k-means"
    },
    "catalogue": {"help": "Parquet table with the catalogue's columns"},
    "name": {
        "help": "name of the plan",
        "choices": sorted(all_plans()),
        "metavar": "name",
    },
    "data_dir": {"help": "folder with the Parquet tables"},
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "records per batch file",
    },
    "--max-batches": {
        "type": int,
        "help": "stop when this many are full; by default never",
    },
    "--progress-log": {"help": "Parquet table to add an entry to every 10,000 records"},
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": [5, 8],
        "help": "tree depths to try",
    },
    "--full-only": {"action": "store_true", "help": "write no batch before it is full"},
    "--start-from": {
        "help": "Parquet track table to begin with; needed for the first run"
    },
    "--idle-seconds": {
        "type": float,
        "help": "keep running until no input came for this long",
    },
    "--request-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--follow-releases": {
        "action": "store_true",
        "help": "switch to newer releases as they come",
    },
    "--use-means": {
        "action": "store_true",
        "help": "fill absent features as training did",
    },
    "--output": {
        "help": "store the result as a Parquet table here instead of previewing it"
    },
}


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send every record of the CSV exports to the track topic."""
    progress_log = args.progress_log and ProgressLog(
        spark, args.progress_log, "publish"
    )
    publish_exports(
        spark, args.exports, open_topic(args.topic), progress_log=progress_log
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Consume the track topic into numbered CSV batches."""
    topic = open_topic(args.topic)
    if args.idle_seconds is not None:
        topic = replace(topic, idle_seconds=args.idle_seconds)
    limits = args.batch_size, args.max_batches or None
    progress_log = args.progress_log and ProgressLog(spark, args.progress_log, "ingest")
    ingest(
        spark,
        topic,
        args.folder,
        *limits,
        full_batches_only=args.full_only,
        progress_log=progress_log,
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check a batch folder for stray files, wrong headers and ragged records."""
    _write_or_show(audit_batch_folder(spark, args.batches), args.output)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Append the cleaned rows of new or grown batch files to one Parquet training table."""
    load_new_batches(spark, args.batches, args.folder)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and publish the three models and the catalogue on all batch files."""
    parts = train_on_batches(spark, args.batches, args.models)
    measure_release(load_release(spark, args.models, parts)).show()


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new release if batch files have appeared or grown since the last time."""
    retrain_on_new_batches(
        spark, args.batches, args.models, args.folder, args.idle_seconds
    )


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Publish models that were saved with plain MLlib, and their catalogue, as a release."""
    import_models(
        spark, args.als, args.forest, args.kmeans, args.catalogue, args.models
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Save the current release in MLlib's own formats, and show that the copies agree with it."""
    exported = export_release(spark, args.models, args.folder)
    verify_export(load_release(spark, args.models, FITTED_PARTS), exported).show()


def _tune(spark: SparkSession, args: Arguments) -> None:
    """Choose the genre classifier's depth by cross-validation, and save that classifier."""
    tune_classifier(
        read_batch_files(spark, args.batches), args.folder, args.depths
    ).show()


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Count the answers that would change if another release were served."""
    releases = (
        load_release(spark, folder, MODELS)
        for folder in (args.models, args.next_models)
    )
    path = storage.require_path(spark, args.requests, "the requests")
    requests_df = spark.read.load(path, args.request_format, REQUEST_SCHEMA)
    _write_or_show(
        count_changes(*releases, deduplicate_requests(requests_df)), args.output
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the whole catalogue with the current release."""
    score_catalogue(spark, args.models, args.folder)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Answer each request that lands in a folder, once."""
    service = start_service(
        stream_requests(spark, args.requests, args.request_format),
        args.models,
        args.folder,
        keep_running=args.idle_seconds is not None,
        follow_releases=args.follow_releases,
        use_means=args.use_means,
    )
    await_termination(service, args.idle_seconds)


def _label(spark: SparkSession, args: Arguments) -> None:
    """Give the new tracks on the topic a genre and a cluster."""
    score_new_tracks(open_topic(args.topic).stream(spark), args.models, args.folder)


def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Store each new sending on the topic once, without its retries and redeliveries."""
    store_first_sendings(open_topic(args.topic).stream(spark), args.folder)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge the new records on the topic into a table with one current row per track."""
    table = CurrentTracksTable(spark, args.folder)
    if args.start_from:
        path = storage.require_path(spark, args.start_from, "the track table")
        table.start_from(spark.read.schema(TRACK_SCHEMA).parquet(path))
    table.follow(open_topic(args.topic).stream(spark))


def _monitor_topic(spark: SparkSession, args: Arguments) -> None:
    """Bring the topic's reject counts and feature statistics up to date, and show them."""
    messages_df = open_topic(args.topic).stream(spark)
    jobs = {
        "outcomes": monitors.monitor_outcomes,
        "features": monitors.monitor_features,
    }
    for name, monitor in jobs.items():
        metrics_df = monitor(messages_df, f"{args.folder}/{name}")
        _write_or_show(metrics_df, args.output and f"{args.output}/{name}")


def _monitor_requests(spark: SparkSession, args: Arguments) -> None:
    """Bring the request counts per hour, endpoint and status up to date, and show the latest."""
    requests_df = stream_requests(spark, args.requests, args.request_format)
    metrics_df = monitors.monitor_requests(requests_df, args.folder)
    _write_or_show(metrics_df.sort("hour_start", ascending=False), args.output)


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Publish, ingest, train and serve, one after the other."""
    requests_df = stream_requests(spark, args.requests, args.request_format)
    run_pipeline(args.exports, requests_df, args.folder, args.batch_size)


def _run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made report or job on a folder of Parquet tables."""
    _write_or_show(all_plans()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        replace_table(df, output_path)
    else:
        df.show(100, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = argparse.ArgumentParser(prog="tracklake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, job: Callable[[SparkSession, Arguments], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    batch_options = ("--batch-size", "--max-batches", "--full-only", "--idle-seconds")
    serve_options = (
        "--request-format",
        "--idle-seconds",
        "--follow-releases",
        "--use-means",
    )
    add("publish", _publish, "exports", "topic", "--progress-log")
    add("ingest", _ingest, "topic", "folder", *batch_options, "--progress-log")
    add("audit", _audit, "batches", "--output")
    add("load", _load, "batches", "folder")
    add("train", _train, "batches", "models")
    add("retrain", _retrain, "batches", "models", "folder", "--idle-seconds")
    add("adopt", _adopt, "als", "forest", "kmeans", "catalogue", "models")
    add("export", _export, "models", "folder")
    add("tune", _tune, "batches", "folder", "--depths")
    add(
        "compare",
        _compare,
        "models",
        "next_models",
        "requests",
        "--request-format",
        "--output",
    )
    add("score", _score, "models", "folder")
    add("serve", _serve, "models", "requests", "folder", *serve_options)
    add("label", _label, "models", "topic", "folder")
    add("drop-resends", _deduplicate, "topic", "folder")
    add("upsert", _upsert, "topic", "folder", "--start-from")
    add("monitor-topic", _monitor_topic, "topic", "folder", "--output")
    add(
        "monitor-requests",
        _monitor_requests,
        "requests",
        "folder",
        "--request-format",
        "--output",
    )
    add(
        "run",
        _run_pipeline,
        "exports",
        "requests",
        "folder",
        "--request-format",
        "--batch-size",
    )
    add("plan", _run_plan, "name", "data_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by ``argv``. Return exit code 1 if its input is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    # Stream handler exceptions already surface as query errors, so suppress py4j's duplicate logs.
    logging.getLogger("py4j").setLevel(logging.CRITICAL)
    try:
        args.job(build_session(f"tracklake {args.command}"), args)
    except TracklakeError as error:
        print(f"tracklake {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
