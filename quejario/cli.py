"""Command-line interface with one subcommand per job, for spark-submit or any scheduler.

The exit status is 0 on success, and 1 if the input was rejected or a data quality rule failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quejario import model
from quejario.errors import InvalidExtractError, IncompleteLoadError
from quejario.functions.complaints import is_open
from quejario.functions.dates import ISO_FORMAT
from quejario.learning import risk
from quejario.operators.cleaning import clean_rows
from quejario.plans import backfill, export, extract, load, merge, quarantine, transform
from quejario.plans.detected_dates import load_with_detected_dates
from quejario.plans.refresh import RefreshPipeline
from quejario.plans.status_summary import StatusSummary
from quejario.plans.versions import VersionedStar
from quejario.quality import profiles, rules
from quejario.registry import QUERIES
from quejario.reports.business import TOP_UNRESOLVED_SQL
from quejario.session import build_session
from quejario.sources import catalog
from quejario.sources.csv_records import read_delivery_records, read_csv_records
from quejario.sources.warehouse import Warehouse
from quejario.storage import files
from quejario.storage.parquet import write_table
from quejario.streaming import ingest, live_tables
from quejario.streaming.job import read_stream
from quejario.suppliers import identity

log = logging.getLogger("quejario")

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "csv-arrivals": ingest.CsvIngestJob,
    "clean-append": ingest.CleanAppendJob,
    "star-load": ingest.StarLoadJob,
    "current-cases": live_tables.CurrentCasesJob,
    "top-unresolved": live_tables.TopUnresolvedJob,
    "daily-activity": live_tables.DailyActivityJob,
    "overdue-cases": live_tables.OverdueCasesJob,
}

OPTIONS = {
    "--source": {
        "help": "a CSV file; for the commands on many files, a folder or glob of them"
    },
    "--as-table": {
        "help": "the source is a Parquet table of (file_id, file_name, content)",
        "action": "store_true",
    },
    "--extract": {
        "help": "a Parquet table of raw records, with their file order in pos"
    },
    "--feed": {"help": "a Parquet table of changes"},
    "--inbox": {
        "help": "the folder in which Parquet files of changes or deliveries appear"
    },
    "--root": {"help": "the folder under which the job keeps all its output"},
    "--landing": {"help": "the landing zone"},
    "--clean": {"help": "the clean table"},
    "--warehouse": {"help": "the folder that holds the five tables"},
    "--tables": {
        "help": "a data folder; for queries on the star alone, also a warehouse"
    },
    "--output": {
        "help": "the Parquet table to write the result to, in place of any earlier one"
    },
    "--database": {"help": "the catalog database in which to register the tables"},
    "--date-format": {
        "help": "the Spark pattern of filing dates, or 'auto' to detect it (default: %(default)s)",
        "default": ISO_FORMAT,
    },
    "--first": {"help": "the first day, as YYYY-MM-DD", "type": date.fromisoformat},
    "--last": {"help": "the last day, as YYYY-MM-DD", "type": date.fromisoformat},
    "--before": {
        "help": "learn from what was filed before this day",
        "type": date.fromisoformat,
    },
    "--model": {"help": "the folder of a risk model"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "text": {"help": "the SQL query"},
    "stream": {"choices": STREAMS},
    "query": {
        "help": "one of: " + ", ".join(QUERIES),
        "choices": QUERIES,
        "metavar": "query",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"quejario {args.command}", args.local), args)
    except (
        InvalidExtractError,
        IncompleteLoadError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quejario", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> None:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in required.split():
            required_kwargs = {"required": True} if option.startswith("--") else {}
            subparser.add_argument(option, **OPTIONS[option], **required_kwargs)
        for option in optional.split():
            subparser.add_argument(option, **OPTIONS[option])

    add_command("refresh", _refresh, "--source --root", "--database --date-format")
    add_command(
        "refresh-files",
        _refresh_files,
        "--source --root",
        "--as-table --database --date-format",
    )
    add_command("extract", _extract, "--source --landing")
    add_command("extract-files", _extract_files, "--source --landing", "--as-table")
    add_command("transform", _transform, "--extract --clean", "--date-format")
    add_command("load", _load, "--extract --warehouse", "--date-format")
    add_command("load-version", _load_version, "--extract --root", "--date-format")
    add_command("clean-files", _clean_files, "--source --clean", "--as-table")
    add_command("publish", _publish, "--clean --warehouse")
    add_command("register", _register, "--warehouse --database")
    add_command("sql", _sql, "text --warehouse", "--output")
    add_command("preview", _preview, "--extract", "--date-format")
    add_command("check", _check, "--extract --first --last", "--date-format")
    add_command("quarantine", _quarantine, "--feed --root", "--date-format")
    add_command("merge", _merge, "--feed --warehouse", "--date-format")
    add_command("summarise", _summarise, "--feed --warehouse --root")
    add_command("store-by-month", _store_by_month, "--extract --clean", "--date-format")
    add_command(
        "backfill", _backfill, "--extract --clean --first --last", "--date-format"
    )
    add_command("export", _export, "--warehouse --output")
    add_command("consolidate", _consolidate, "--warehouse --root")
    add_command("train-risk", _train_risk, "--warehouse --before --model")
    add_command("score-risk", _score_risk, "--warehouse --model", "--output")
    add_command(
        "stream", _stream, "stream --inbox --root", "--warehouse --every --date-format"
    )
    add_command("query", _query, "query --tables", "--output")
    return parser


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on one CSV file, and show the ten giros with the most unresolved cases."""
    RefreshPipeline(spark, args.root, args.date_format, args.database).from_file(
        args.source
    )
    _show(spark.sql(TOP_UNRESOLVED_SQL))


def _refresh_files(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on multiple CSV files, rejecting invalid ones."""
    RefreshPipeline(spark, args.root, args.date_format, args.database).from_files(
        _read_records(spark, args)
    )
    _show(spark.sql(TOP_UNRESOLVED_SQL))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Validate one CSV file and write its records to the landing zone."""
    extract.extract_file(spark, args.source, args.landing)


def _extract_files(spark: SparkSession, args: Namespace) -> None:
    """Validate multiple CSV files and write the valid ones to the landing zone."""
    if args.as_table:
        landing = extract.extract_deliveries(
            spark.read.parquet(args.source), args.landing
        )
    else:
        landing = extract.extract_files(
            read_csv_records(spark, args.source), args.landing
        )
    _show(landing.ledger.groupBy("verdict").count())


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean a landed extract and write the clean table."""
    transform.transform(
        _read_source(spark, args.extract, args.clean), args.clean, args.date_format
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Clean a landed extract and publish it as a star schema."""
    load.load(
        spark.read.parquet(args.extract),
        Warehouse(spark, args.warehouse),
        args.date_format,
    )


def _load_version(spark: SparkSession, args: Namespace) -> None:
    """Load a landed extract into a versioned star schema that retains all previous loads."""
    VersionedStar(spark, args.root).load(
        spark.read.parquet(args.extract), args.date_format
    )


def _clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean multiple CSV files into one table, detecting the date format of each file."""
    files.require_disjoint_paths(spark, args.source, args.clean)
    load_with_detected_dates(_read_records(spark, args), args.clean)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a star schema from an existing clean table."""
    load.publish_star(spark.read.parquet(args.clean), Warehouse(spark, args.warehouse))


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse directories as external tables."""
    table_names = catalog.register_tables(spark, args.warehouse, args.database)
    log.info("registered in %s: %s", args.database, ", ".join(table_names))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    catalog.register_tables(spark, args.warehouse)
    _write_or_show(catalog.run_query(spark, args.text), args.warehouse, args.output)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show an extract's first raw records, its first clean rows and their types."""
    preview = profiles.preview(
        spark.read.parquet(args.extract), date_format=args.date_format
    )
    print(preview.describe())
    _show(preview.clean)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality rules on an extract, given its expected filing date range."""
    clean_df = clean_rows(spark.read.parquet(args.extract), args.date_format)
    results = rules.evaluate_rules(
        clean_df, rules.build_complaint_suite(args.first, args.last)
    ).collect()
    for result in results:
        log.info("%s: %d of %d rows failed", result.rule, result.failed, result.checked)
    if failed_rules := [result.rule for result in results if not result.passed]:
        raise InvalidExtractError(
            f"the extract breaks the rules {', '.join(failed_rules)}"
        )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the change feed into clean and quarantined rows."""
    quarantine.quarantine_feed(
        spark.read.parquet(args.feed), args.root, args.date_format
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    merge.merge_changes(spark.read.parquet(args.feed), warehouse, args.date_format)


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Apply the feed to the stored counts per giro and status."""
    summary = StatusSummary(spark, args.root, Warehouse(spark, args.warehouse).star())
    summary.apply(spark.read.parquet(args.feed))


def _store_by_month(spark: SparkSession, args: Namespace) -> None:
    """Write an extract's clean rows, partitioned by filing month."""
    records = _read_source(spark, args.extract, args.clean)
    backfill.write_monthly_partitions(records, args.clean, args.date_format)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a range of whole months in a table partitioned by month."""
    new_records = _read_source(spark, args.extract, args.clean)
    backfill.backfill_months(
        new_records, args.clean, args.first, args.last, args.date_format
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as one denormalized table, partitioned by filing year."""
    files.require_disjoint_paths(spark, args.warehouse, args.output)
    export.export_flat(Warehouse(spark, args.warehouse).star(), args.output)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate suppliers that differ only in spelling, writing new dimension and fact tables."""
    files.require_disjoint_paths(spark, args.warehouse, args.root)
    identity.consolidate_suppliers(Warehouse(spark, args.warehouse).star(), args.root)


def _train_risk(spark: SparkSession, args: Namespace) -> None:
    """Train a model of the risk that a complaint ends unresolved and save it to a new directory."""
    risk.train(Warehouse(spark, args.warehouse).star(), args.before, args.model)


def _score_risk(spark: SparkSession, args: Namespace) -> None:
    """Score the open complaints with a stored risk model."""
    star = Warehouse(spark, args.warehouse).star()
    _write_or_show(
        risk.score(star, star.facts.where(is_open()), args.model),
        args.warehouse,
        args.output,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint; star-load also requires a warehouse."""
    job_class = STREAMS[args.stream]
    if job_class is not ingest.StarLoadJob:
        job = job_class(spark, args.root, date_format=args.date_format)
    elif args.warehouse:
        job = job_class(
            spark, args.root, Warehouse(spark, args.warehouse).star(), args.date_format
        )
    else:
        raise SystemExit("quejario stream: star-load needs --warehouse")
    schema = (
        model.DELIVERY_SCHEMA if job_class is ingest.CsvIngestJob else model.FEED_SCHEMA
    )
    job.start(read_stream(spark, args.inbox, schema), args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined audit, report or model."""
    _write_or_show(QUERIES[args.query](spark, args.tables), args.tables, args.output)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.as_table:
        return read_delivery_records(spark.read.parquet(args.source))
    return read_csv_records(spark, args.source)


def _read_source(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    files.require_disjoint_paths(spark, source_path, target_path)
    return spark.read.parquet(source_path)


def _write_or_show(df: DataFrame, source_path: str, output_path: str | None) -> None:
    if output_path:
        files.require_disjoint_paths(df.sparkSession, source_path, output_path)
        log.info(
            "wrote %d rows to %s", write_table(df, output_path).row_count, output_path
        )
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
