"""Persist input and output metrics for each run. Value distributions are never truncated."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import Edition
from tiffinlake.functions.text import map_lookup
from tiffinlake.operators.rows import union_all
from tiffinlake.session import constant_frame
from tiffinlake.sources import uploads
from tiffinlake.star import tables
from tiffinlake.star.tables import Table
from tiffinlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "load_report"
METRIC_SCHEMA = "table_name string, figure string, subject string, campaign_id string, amount double"

# Columns to profile with value counts (DISTRIBUTIONS) and non-null counts (_COVERAGE).
DISTRIBUTIONS = {
    tables.FACT_ORDERS: ("platform", "order_status"),
    tables.FACT_APP_EVENTS: ("action",),
    tables.FACT_CHAT_EVENTS: ("action", "restaurant_name"),
    tables.FACT_CAMPAIGNS: ("campaign_name", "delivery_status"),
    tables.AGG_CUSTOMERS: ("customer_segment",),
}
_COVERAGE = {
    tables.FACT_ORDER_GEO: (
        "restaurant_pincode",
        "customer_pincode",
        "delivery_address",
    )
}

_CHAT_REACH = {
    "unique_customers": "customer_contact",
    "unique_restaurants": "restaurant_name",
}
_CAMPAIGN_METRICS = [
    "total_recipients",
    "sent_count",
    "delivered_count",
    "read_count",
    "orders_after_24h",
    "conversion_rate_pct",
]


def store_report(
    warehouse: Warehouse,
    written_tables: Mapping[Table, DataFrame],
    run_id: str | None = None,
    extra_metrics: Sequence[DataFrame] = (),
) -> None:
    """Append metrics for the written rows, plus any `extra_metrics`, tagged with the run ID."""
    spark = warehouse.spark
    run_id = run_id or uuid4().hex
    zero_metrics = (
        {"table_name": table.name, "figure": metric, "amount": 0}
        for table in written_tables
        for metric in _dimension_expressions(table)
        if metric not in DISTRIBUTIONS.get(table, ())
    )
    metric_dfs = [
        constant_frame(spark, zero_metrics, METRIC_SCHEMA),
        _count_metrics(written_tables),
        *extra_metrics,
    ]
    if tables.FACT_CHAT_EVENTS in written_tables:
        metric_dfs.append(_chat_reach_metrics(written_tables[tables.FACT_CHAT_EVENTS]))
    if tables.AGG_CAMPAIGNS in written_tables and warehouse.parts(
        tables.AGG_CAMPAIGNS.name
    ):
        metric_dfs.append(_campaign_metrics(written_tables[tables.AGG_CAMPAIGNS]))
    report = (
        union_all(metric_dfs)
        .groupBy("table_name", "figure", "subject", "campaign_id")
        .agg(F.sum("amount").alias("amount"), F.lit(run_id).alias("run"))
    )
    stored_df = warehouse.append(REPORT_TABLE, report, run_id)
    if log.isEnabledFor(logging.INFO):
        for *labels, amount, _ in stored_df.orderBy(
            stored_df.columns
        ).toLocalIterator():
            log.info("%s: %.15g", " ".join(filter(None, labels)), amount)


def read_report(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read the metrics for a single run."""
    return warehouse.read(REPORT_TABLE, METRIC_SCHEMA, [run_id])


def input_metrics(ledger_entries: DataFrame, edition: Edition) -> DataFrame:
    """Compute per-feed row counts and the campaign file count from a run's ledger entries."""
    campaign_feed = edition.campaign_feed.name
    metric_keys = [
        *((feed.name, "rows") for feed in edition.feeds),
        (campaign_feed, "files"),
    ]
    zero_metrics = (
        {"table_name": name, "figure": metric, "amount": 0}
        for name, metric in metric_keys
    )
    file_metrics = (
        ledger_entries.where(F.col("status") == uploads.OK)
        .groupBy(F.col("feed").alias("table_name"), "file_name")
        .agg(F.sum("record_count").alias("rows"), F.lit(1).alias("files"))
        .unpivot("table_name", ["rows", "files"], "figure", "amount")
        .where((F.col("figure") == "rows") | (F.col("table_name") == campaign_feed))
    )
    return union_all(
        [
            constant_frame(ledger_entries.sparkSession, zero_metrics, METRIC_SCHEMA),
            file_metrics,
        ]
    )


def _dimension_expressions(table: Table) -> dict[str, str]:
    """Map each count metric to its SQL grouping expression, which is null for excluded rows."""
    coverage_exprs = {
        f"with_{name}": f"nvl2({name}, '', NULL)" for name in _COVERAGE.get(table, ())
    }
    return {
        "rows": "''",
        **coverage_exprs,
        **{name: name for name in DISTRIBUTIONS.get(table, ())},
    }


def _count_metrics(written_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count dimension combinations for all tables in one aggregation, then explode the result."""
    dimensions = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            *(
                f"{sql} AS facet_{index}"
                for index, sql in enumerate(_dimension_expressions(table).values())
            ),
        )
        for table, df in written_tables.items()
    )
    metric_names = {
        f"{t.name}{index}": name
        for t in written_tables
        for index, name in enumerate(_dimension_expressions(t))
    }
    is_distribution = F.col("figure").isin(
        [name for columns in DISTRIBUTIONS.values() for name in columns]
    )
    return (
        dimensions.groupBy(dimensions.columns)
        .agg(F.count("*").alias("amount"))
        .select("table_name", "amount", F.posexplode(F.array(dimensions.columns[1:])))
        .where(F.isnotnull("col"))
        .withColumn(
            "figure",
            map_lookup(
                F.concat("table_name", F.col("pos").cast("string")), metric_names
            ),
        )
        .select(
            "table_name",
            "figure",
            F.when(is_distribution, F.col("col")).alias("subject"),
            "amount",
        )
    )


def _chat_reach_metrics(events: DataFrame) -> DataFrame:
    distinct_counts = events.select(
        F.lit(tables.FACT_CHAT_EVENTS.name).alias("table_name"),
        *(
            F.count_distinct(column).alias(metric)
            for metric, column in _CHAT_REACH.items()
        ),
    )
    return distinct_counts.unpivot("table_name", list(_CHAT_REACH), "figure", "amount")


def _campaign_metrics(campaigns: DataFrame) -> DataFrame:
    id_columns = [
        F.lit(tables.AGG_CAMPAIGNS.name).alias("table_name"),
        F.col("campaign_name").alias("subject"),
        F.col("campaign_id"),
    ]
    return campaigns.unpivot(id_columns, _CAMPAIGN_METRICS, "figure", "amount")
