"""Replay the export history as successive deliveries, as the scheduled jobs would receive it.

A replay backfills an empty warehouse and shows that a job produces the correct table after
repeated, empty or interrupted runs. `cutoffs` are the arrival dates at which a new delivery begins.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION
from tiffinlake.functions.labels import first_matching_label
from tiffinlake.functions.times import week_start
from tiffinlake.operators.joins import lookup
from tiffinlake.plans import merges
from tiffinlake.plans.compaction import compact, compaction_steps
from tiffinlake.plans.corrections import CorrectingRun
from tiffinlake.plans.deliveries import delivery_from_exports
from tiffinlake.plans.inbox import ARCHIVE_LEDGER, archive_new_files
from tiffinlake.plans.incremental import append_new_app_events
from tiffinlake.plans.load import load_exports, load_files
from tiffinlake.plans.refresh import refresh_aggregate
from tiffinlake.plans.run import LoadRun
from tiffinlake.sources.exports import Exports, open_exports
from tiffinlake.sources.feeds import APP_FUNNEL, MAIN_FEEDS, MissingFeedError
from tiffinlake.sources.offers import EXPORT_UPLOADS_TABLE, Offer
from tiffinlake.sources.uploads import (
    as_exports,
    decode_and_materialize,
    read_uploads,
    route_to_feeds,
)
from tiffinlake.star import tables
from tiffinlake.star.aggregates import PLATFORM_DAY, funnel_conversion
from tiffinlake.star.views import RawStarSchema
from tiffinlake.storage.ledger import Ledger
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.sections import collect_partition_values, week_partition_value
from tiffinlake.storage.warehouse import Warehouse

DEFAULT_CUTOFFS = (date(2026, 2, 1),)

_FACTS_BEFORE_FAILURE = (tables.FACT_ORDERS, tables.FACT_APP_EVENTS)


def split_by_arrival(exports: Exports, cutoffs: Sequence[date]) -> dict[int, Exports]:
    """Split the exports into deliveries at the ascending cutoffs, keyed by 1-based run number."""
    cutoff_filters = [F.lit(False), *map(_arrived_before, cutoffs), F.lit(True)]
    return {
        run: exports.where(~before_start & before_end)
        for run, (before_start, before_end) in enumerate(
            pairwise(cutoff_filters), start=1
        )
    }


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Load each delivery, simulate a failure during the last load, then recover and rerun it."""
    exports = open_exports(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in cutoffs:
        load_exports(warehouse, exports.where(_arrived_before(cutoff)))

    ledger = Ledger(warehouse)
    interrupted_run = LoadRun(
        ledger, delivery_from_exports(ledger, exports, STANDARD_EDITION.feeds)
    )
    interrupted_run.store_dimensions_and_facts(_FACTS_BEFORE_FAILURE)

    reopened = Warehouse(spark, warehouse.root)
    load_exports(reopened, exports)
    return load_exports(reopened, exports)


def warehouse_load_from_inbox_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 3, 1),),
) -> DataFrame:
    """Replay uploads and corrections by modification time, failing and retrying the last load."""
    uploaded_files = read_uploads(spark, data_dir, EXPORT_UPLOADS_TABLE)
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in cutoffs:
        load_files(
            warehouse,
            Offer.of_uploads(uploaded_files.where(_before("modified_at", cutoff))),
        )

    with suppress(MissingFeedError):
        if interrupted_run := CorrectingRun.of(
            warehouse, Offer.of_uploads(uploaded_files)
        ):
            interrupted_run.store_dimensions_and_facts(_FACTS_BEFORE_FAILURE)

    reopened = Warehouse(spark, warehouse.root)
    load_files(reopened, Offer.of_uploads(uploaded_files))
    return load_files(reopened, Offer.of_uploads(uploaded_files))


def app_funnel_schema_growth(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFFS[0],
) -> DataFrame:
    """Replay app event schema evolution: early exports, uploads with new columns, later exports."""
    warehouse = Warehouse(spark, warehouse_dir)
    early, late = (
        delivery[APP_FUNNEL]
        for delivery in _read_deliveries(spark, data_dir, [cutoff]).values()
    )
    files = decode_and_materialize(
        route_to_feeds(read_uploads(spark, data_dir), MAIN_FEEDS), [APP_FUNNEL]
    )
    for run, raw_events in enumerate(
        [early, as_exports(files, [APP_FUNNEL])[APP_FUNNEL], late], start=1
    ):
        append_new_app_events(warehouse, raw_events, run)
    events = warehouse.read(tables.FACT_APP_EVENTS.name)
    return events.select(
        *("row_id", "load_run", "action", "timestamp", "shop_id", "customer_contact"),
        tables.get_extra_column(events, "Device").alias("device"),
        tables.get_extra_column(events, "Build No").alias("build_no"),
    )


def funnel_fact_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append app events by arrival week, interrupt and resume compaction, and count each week."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = tables.FACT_APP_EVENTS
    exports = open_exports(spark, data_dir)
    arrival_weeks = exports[APP_FUNNEL].select(
        "row_seq", week_partition_value("arrived_at").alias("delivery")
    )
    events = materialize(
        RawStarSchema(exports).numbered_app_events().join(arrival_weeks, "row_seq")
    )
    deliveries = sorted(collect_partition_values(events, F.array("delivery")))

    def append_weeks(weeks: Sequence[str]) -> None:
        for week in weeks:
            fact.store(
                warehouse, events.where(F.col("delivery") == week), f"delivery-{week}"
            )

    append_weeks(deliveries)
    loads_per_step = len(deliveries) // 2 + 1
    next(
        compaction_steps(
            warehouse, fact, newest_too=True, loads_per_step=loads_per_step
        ),
        None,
    )
    compact(Warehouse(spark, warehouse.root), fact, newest_too=True)
    append_weeks(deliveries[-1:])

    compacted = warehouse.read(fact.name, events.drop("extra_cells").schema)
    return compacted.groupBy(week_start("event_date").alias("week_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("delivery").alias("merged_deliveries"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.sum("action_order").alias("control_total"),
    )


def orders_append_new_only(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Append each delivery's new orders, replay the last delivery, and return the orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    runs = list(_read_deliveries(spark, data_dir, cutoffs).items())
    for run, delivery in (*runs, runs[-1]):
        merges.append_new_orders(warehouse, delivery, run)
    return warehouse.read(tables.FACT_ORDERS.name).select(
        "order_id",
        "load_run",
        "created_at",
        "order_value",
        "order_status",
        "customer_contact",
        "shop_id",
        "channel",
        "platform",
    )


def platform_daily_late_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Refresh the daily platform aggregate after each delivery, including late-arriving orders.

    `refresh_result` records the last delivery's effect on each row: kept, new or refreshed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = _read_deliveries(spark, data_dir, cutoffs)
    for run, delivery in deliveries.items():
        merges.append_new_orders(warehouse, delivery, run)
        refresh_aggregate(warehouse, tables.AGG_PLATFORM_DAILY)
    last_run = max(deliveries)
    outcomes = {
        "kept": F.max("load_run") < last_run,
        "new": F.min("load_run") == last_run,
    }
    grouped_orders = warehouse.read(tables.FACT_ORDERS.name).groupBy(*PLATFORM_DAY)
    results = grouped_orders.agg(
        first_matching_label(outcomes, "refreshed").alias("refresh_result")
    )
    return lookup(warehouse.read(tables.AGG_PLATFORM_DAILY.name), results, PLATFORM_DAY)


def order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert each delivery into the table of first and current order statuses."""
    warehouse = Warehouse(spark, warehouse_dir)
    for delivery in _read_deliveries(spark, data_dir, cutoffs).values():
        merges.merge_order_statuses(warehouse, delivery)
    return warehouse.read(merges.ORDER_STATUS_TABLE).drop("earliest", "latest")


def dim_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert each delivery's customers into the dimension, retaining existing customers."""
    warehouse = Warehouse(spark, warehouse_dir)
    for delivery in _read_deliveries(spark, data_dir, cutoffs).values():
        merges.merge_customers(warehouse, delivery)
    return warehouse.read(tables.DIM_CUSTOMERS.name)


def dim_restaurants_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Merge each delivery's restaurants into the dimension, inserting shops and filling nulls."""
    warehouse = Warehouse(spark, warehouse_dir)
    for delivery in _read_deliveries(spark, data_dir, cutoffs).values():
        merges.merge_restaurants(warehouse, delivery)
    return warehouse.read(tables.DIM_RESTAURANTS.name).drop("seller_name")


def campaign_receipts_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert each delivery's campaign reports, keeping each recipient's most advanced status."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run, delivery in _read_deliveries(spark, data_dir, cutoffs).items():
        merges.merge_campaign_receipts(warehouse, delivery, run)
    return warehouse.read(merges.RECEIPTS_TABLE).drop("runs")


def funnel_aggregate_replace(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Overwrite the funnel aggregate from each delivery; a final empty run must be a no-op."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = [
        *_read_deliveries(spark, data_dir, cutoffs).values(),
        Exports.empty(spark),
    ]
    for run, delivery in enumerate(deliveries, start=1):
        metrics = funnel_conversion(RawStarSchema(delivery).app_events).withColumn(
            "load_run", F.lit(run)
        )
        tables.AGG_FUNNEL_CONVERSION.store(warehouse, metrics)
    return warehouse.read(tables.AGG_FUNNEL_CONVERSION.name)


def processed_file_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive the first half of the uploads, rerun on all of them, and return the ledger."""
    warehouse = Warehouse(spark, warehouse_dir)
    uploaded_files = read_uploads(spark, data_dir)
    median_seq = uploaded_files.select(F.percentile_approx("upload_seq", 0.5)).first()[
        0
    ]
    archive_new_files(
        warehouse, uploaded_files.where(F.col("upload_seq") <= median_seq)
    )
    archive_new_files(warehouse, uploaded_files)
    return Ledger(warehouse, ARCHIVE_LEDGER).versions()


def _read_deliveries(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date]
) -> dict[int, Exports]:
    return split_by_arrival(open_exports(spark, data_dir), cutoffs)


def _arrived_before(cutoff: date) -> Column:
    return _before("arrived_at", cutoff)


def _before(timestamp_column: str, cutoff: date) -> Column:
    return F.col(timestamp_column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
