"""The command line: load the warehouse, publish the reports, run a stream or any named job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.operators.ad_log import encode_clicks
from shoptrail.operators.bans import BAN_THRESHOLD
from shoptrail.operators.cohorts import CohortBounds
from shoptrail.plans.index import all_jobs
from shoptrail.plans.inputs import Shop
from shoptrail.plans.loading import warehouse_load
from shoptrail.plans.reports import run_reports, run_saved_reports
from shoptrail.session import build_session
from shoptrail.sources.jdbc import JdbcDatabase
from shoptrail.sources.report_stores import ReportStore
from shoptrail.sources.topics import FolderTopic, KafkaTopic, Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import ad_ingest, ad_totals
from shoptrail.streaming.blacklist import BlacklistJob
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.job import StreamJob

# Streaming jobs whose only input is the click topic.
TOPIC_JOBS = {
    "ingest": ad_ingest.ClickIngest,
    "resend-filter": ad_ingest.ResendFilter,
    "daily-counts": ad_totals.DailyClickCounts,
    "area-board": ad_totals.AreaAdBoard,
    "sliding-hour": ad_totals.SlidingHourCounts,
    "late-clicks": ad_totals.LateClickRouting,
    "bursts": ClickBursts,
}

# Parameters that `run` forwards to jobs that accept them, as name: (type, help text).
JOB_PARAMETERS = {
    "database": (str, "the catalog database for the job's tables"),
    "table_path": (str, "the stored table that the job updates"),
    "work_dir": (str, "keeps a stream's position and tables between runs"),
    "delivery_id": (
        int,
        "the number of this delivery; one that was applied is skipped",
    ),
    "threshold": (int, "clicks on one ad in one day that earn a ban"),
    "cutoff": (date.fromisoformat, "a model learns only from before this day"),
    "first_open_day": (
        date.fromisoformat,
        "compaction leaves this day and later ones alone",
    ),
    "target_bytes": (int, "the file size that compaction aims at"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    options.command(options)


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    settings = {"spark.sql.catalogImplementation": "hive"} if options.hive else {}
    return SparkSession.getActiveSession() or build_session(
        "shoptrail", options.master, settings
    )


def _open_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if options.kafka_servers:
        return KafkaTopic(
            spark, options.kafka_servers, options.topic, options.kafka_options
        )
    return FolderTopic(spark, options.topic_folder)


def _open_report_store(spark: SparkSession, options: argparse.Namespace) -> ReportStore:
    if options.jdbc_url:
        return JdbcDatabase(spark, options.jdbc_url, options.jdbc_options)
    return Warehouse.open(spark, options.report_database)


def _load_warehouse(options: argparse.Namespace) -> None:
    """Replace the warehouse's action table and dimensions from a data folder."""
    profile = warehouse_load(
        _get_spark_session(options), options.data_dir, options.database
    )
    profile.show(n=100, truncate=False)


def _run_reports(options: argparse.Namespace) -> None:
    """Make the four reports from the warehouse and publish them."""
    bounds = CohortBounds(
        options.start_date, options.end_date, options.start_age, options.end_age
    )
    if options.condition_ids and not options.conditions:
        raise SystemExit("--condition-ids needs --conditions")
    if options.conditions and (
        bounds != CohortBounds() or options.flow != PURCHASE_FUNNEL
    ):
        raise SystemExit("saved conditions bring their own bounds and flow")
    spark = _get_spark_session(options)
    warehouse = Warehouse(spark, options.database)
    store = _open_report_store(spark, options)
    if options.conditions:
        conditions = spark.read.schema(schemas.CONDITIONS).parquet(options.conditions)
        tables = run_saved_reports(
            warehouse, store, conditions, options.condition_ids, options.task_id
        )
    else:
        tables = run_reports(warehouse, store, bounds, options.flow, options.task_id)
    for table, df in tables.items():
        print(f"{table}: {df.count()} rows")


def _publish_clicks(options: argparse.Namespace) -> None:
    """Send the clicks of a stored ad log to the topic."""
    spark = _get_spark_session(options)
    _open_topic(spark, options).publish(
        encode_clicks(Shop(spark, options.data_dir).ad_clicks())
    )


def _run_blacklist(options: argparse.Namespace) -> None:
    """Watch the topic and ban users who click one ad too often in a day."""
    spark = _get_spark_session(options)

    def read_manual_bans() -> DataFrame:
        return spark.read.schema(schemas.MANUAL_BANS).parquet(options.manual_bans)

    initial_counters = None
    if options.stored_counters:
        initial_counters = spark.read.schema(schemas.STORED_COUNTERS).parquet(
            options.stored_counters
        )
    job = BlacklistJob(
        spark,
        options.work_dir,
        options.threshold,
        read_manual_bans if options.manual_bans else None,
        initial_counters,
    )
    _consume_topic(job, options)


def _run_streaming_job(options: argparse.Namespace) -> None:
    """Run another streaming job on the click topic."""
    _consume_topic(
        TOPIC_JOBS[options.job](_get_spark_session(options), options.work_dir), options
    )


def _consume_topic(job: StreamJob, options: argparse.Namespace) -> None:
    if options.database:
        job.create_views(Warehouse.open(job.spark, options.database))
    messages = _open_topic(job.spark, options).subscribe(job.work_dir, options.start)
    if options.once:
        job.catch_up(messages)
    else:
        job.run_forever(messages, trigger={"processingTime": options.interval})


def _run_job(options: argparse.Namespace) -> None:
    """Run a named job on a data folder."""
    job = all_jobs()[options.job]
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in JOB_PARAMETERS
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {', '.join(sorted(unsupported))}")
    result = job(_get_spark_session(options), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_int_list(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, whatever spark-submit sets"
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep databases in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load_warehouse)
    load_parser.add_argument("--data-dir", required=True)
    load_parser.add_argument("--database", required=True)

    _add_report_arguments(add_command("reports", _run_reports))

    publish_parser = add_command("publish", _publish_clicks)
    publish_parser.add_argument("--data-dir", required=True)
    _add_topic_arguments(publish_parser)

    _add_blacklist_arguments(add_command("blacklist", _run_blacklist))

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=TOPIC_JOBS)
    _add_stream_arguments(stream_parser)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("--data-dir", required=True)
    run_parser.add_argument(
        "--output", help="a new folder for the result; else print its first rows"
    )
    for name, (arg_type, help_text) in JOB_PARAMETERS.items():
        flag = f"--{name.replace('_', '-')}"
        run_parser.add_argument(
            flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
        )

    add_command("jobs", _list_jobs)
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", required=True, help="the warehouse database to read"
    )
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--jdbc-url", help="publish to this relational database")
    target.add_argument("--report-database", help="publish to this catalog database")
    parser.add_argument(
        "--jdbc-options",
        type=_read_json_file,
        default={},
        help="JSON file with user, password, ...",
    )
    for bound in ("start", "end"):
        parser.add_argument(
            f"--{bound}-date", type=date.fromisoformat, help="inclusive"
        )
        parser.add_argument(f"--{bound}-age", type=int, help="inclusive")
    parser.add_argument(
        "--flow", type=_parse_int_list, default=PURCHASE_FUNNEL, help="such as 1,2,3"
    )
    parser.add_argument(
        "--conditions", help="Parquet path of saved conditions to run instead"
    )
    parser.add_argument(
        "--condition-ids", type=_parse_int_list, help="such as 3,8; by default, all"
    )
    parser.add_argument("--task-id", help="by default, a new one")


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument("--kafka-servers", help="host:port,...")
    transport.add_argument("--topic-folder", help="a folder that stands in for Kafka")
    parser.add_argument("--topic", default="ads_log", help="the Kafka topic")
    parser.add_argument(
        "--kafka-options",
        type=_read_json_file,
        default={},
        help="JSON file with connector options",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    _add_topic_arguments(parser)
    parser.add_argument(
        "--work-dir", required=True, help="keeps the job's position and tables"
    )
    parser.add_argument(
        "--database", help="the catalog database for views of the job's tables"
    )
    parser.add_argument("--start", choices=("latest", "earliest"), default="latest")
    parser.add_argument(
        "--interval", default="2 seconds", help="time between micro-batches"
    )
    parser.add_argument("--once", action="store_true", help="stop after catching up")


def _add_blacklist_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser)
    parser.add_argument("--threshold", type=int, default=BAN_THRESHOLD)
    parser.add_argument(
        "--manual-bans", help="Parquet path of the staff's list, read every batch"
    )
    parser.add_argument(
        "--stored-counters", help="Parquet path of counters to continue from"
    )
