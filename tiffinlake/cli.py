"""Command-line interface: `python -m tiffinlake COMMAND`, or `spark-submit` with `__main__.py`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake import learning, plans, reports
from tiffinlake.editions import EDITIONS, STANDARD_EDITION
from tiffinlake.plans.compaction import compact
from tiffinlake.plans.ingest import ingest_folder
from tiffinlake.plans.load import (
    load_cumulative_exports,
    load_drop_folder,
    warehouse_load,
)
from tiffinlake.plans.publish import publish, summarize_database
from tiffinlake.session import build_session
from tiffinlake.sources.exports import open_exports, stream_exports
from tiffinlake.star.tables import FACTS
from tiffinlake.storage.checkpoints import inherited_checkpoints
from tiffinlake.storage.database import Database, get_session_jdbc_options
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming import conversions, events, orders
from tiffinlake.streaming.files import start_drop_folder_stream

DROP_FOLDER = "drop-folder"
COMPACTABLE_TABLES = {table.name: table for table in (*FACTS, *events.LIVE_FACTS)}
STREAMS = {
    "app-events": events.ingest_app_events,
    "chat-events": events.ingest_chat_events,
    "funnel-conversion": events.track_funnel_conversion,
    "platform-daily": orders.track_platform_daily,
    "campaign-conversions": conversions.track_campaign_conversions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffinlake").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.command(args)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that take `spark` and `data_dir` first."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, reports, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _load(args: argparse.Namespace) -> None:
    edition = EDITIONS[args.edition]
    if args.kind == "tables" and args.first_file_only:
        raise SystemExit("--first-file-only needs --from drop-folder")
    if (
        args.kind == "tables"
        and args.cumulative_funnels
        and edition.campaign_feed.is_workbook
    ):
        raise SystemExit(
            "with workbooks, --cumulative-funnels needs --from drop-folder"
        )
    if args.checkpoints and not args.cumulative_funnels:
        raise SystemExit("--checkpoints needs --cumulative-funnels")

    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    checkpoints = None
    if args.cumulative_funnels:
        checkpoints = inherited_checkpoints(spark, args.checkpoints or args.source)
    if args.kind != "tables":
        summary_df = load_drop_folder(
            warehouse,
            args.source,
            edition,
            first_file_only=args.first_file_only,
            cumulative_funnels=args.cumulative_funnels,
            inherited=checkpoints,
        )
    elif args.cumulative_funnels:
        exports = open_exports(spark, args.source)
        summary_df = load_cumulative_exports(warehouse, exports, checkpoints, edition)
    else:
        summary_df = warehouse_load(spark, args.source, args.warehouse, edition)
    _show_summary(summary_df)


def _ingest(args: argparse.Namespace) -> None:
    profile_df = ingest_folder(Warehouse(build_session(), args.warehouse), args.source)
    profile_df.groupBy("feed", "status").agg(
        F.count_distinct("upload_seq").alias("files")
    ).show()


def _compact(args: argparse.Namespace) -> None:
    compact(
        Warehouse(build_session(), args.warehouse),
        COMPACTABLE_TABLES[args.table],
        args.newest_too,
    )


def _publish(args: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    database = Database(spark, get_session_jdbc_options(spark))
    publish(warehouse, database)
    _show_summary(summarize_database(warehouse, database, EDITIONS[args.edition]))


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.orderBy("table_name", "platform").show(truncate=False)


def _stream(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), args.warehouse)
    if args.job == DROP_FOLDER:
        query = start_drop_folder_stream(
            warehouse, args.source, args.every, args.max_bytes_per_batch
        )
    else:
        streams = stream_exports(warehouse.spark, args.source, args.max_bytes_per_batch)
        query = STREAMS[args.job](streams, warehouse, args.every)
    query.awaitTermination()


def _run(args: argparse.Namespace) -> None:
    job = discover_batch_jobs()[args.job]
    accepts_warehouse = "warehouse_dir" in inspect.signature(job).parameters
    if args.warehouse and not accepts_warehouse:
        raise SystemExit(f"{args.job} stores nothing; use --output to keep its result")
    job_kwargs = {"warehouse_dir": args.warehouse} if accepts_warehouse else {}
    result_df = job(build_session(), args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_batch_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tiffinlake", description="Order and campaign analytics."
    )
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, "load new raw data into the warehouse")
    load_parser.add_argument("source", help="the folder of the raw data")
    load_parser.add_argument("--warehouse", required=True)
    source_kinds = ["tables", "csv", DROP_FOLDER]
    load_parser.add_argument(
        "--from", dest="kind", choices=source_kinds, default="tables"
    )
    load_parser.add_argument(
        "--edition", choices=EDITIONS, default=STANDARD_EDITION.name
    )
    load_parser.add_argument(
        "--first-file-only", action="store_true", help="one file per feed and run"
    )
    load_parser.add_argument(
        "--cumulative-funnels", action="store_true", help="files repeat old events"
    )
    load_parser.add_argument(
        "--checkpoints", help="the folder of load_checkpoints, if not the source"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "store a folder of CSV files as raw tables"
    )
    ingest_parser.add_argument("source", help="the folder of the files")
    ingest_parser.add_argument("--warehouse", required=True)

    compact_parser = add_command(
        "compact", _compact, "merge the appends of a fact into one part per week"
    )
    compact_parser.add_argument("table", choices=COMPACTABLE_TABLES)
    compact_parser.add_argument("--warehouse", required=True)
    compact_parser.add_argument(
        "--newest-too", action="store_true", help="no job will repeat its last load"
    )

    publish_parser = add_command(
        "publish", _publish, "copy the warehouse to the JDBC database"
    )
    publish_parser.add_argument("--warehouse", required=True)
    publish_parser.add_argument(
        "--edition", choices=EDITIONS, default=STANDARD_EDITION.name
    )

    stream_parser = add_command(
        "stream", _stream, "keep a live table current as files arrive"
    )
    stream_parser.add_argument("job", choices=[*STREAMS, DROP_FOLDER])
    stream_parser.add_argument("source", help="the folder that files arrive in")
    stream_parser.add_argument("--warehouse", required=True)
    stream_parser.add_argument(
        "--every", help='such as "10 minutes"; by default, catch up and stop'
    )
    stream_parser.add_argument("--max-bytes-per-batch", type=int)

    run_parser = add_command("run", _run, "run one table job, report or model")
    run_parser.add_argument(
        "job", choices=discover_batch_jobs(), metavar="JOB", help="see the list command"
    )
    run_parser.add_argument(
        "source", help="export tables or, for most reports, a loaded warehouse"
    )
    run_parser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; by default, show a preview"
    )

    add_command("list", _list, "describe the jobs that the run command knows")
    return parser
