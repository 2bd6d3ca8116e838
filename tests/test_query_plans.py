"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.learning.recommendations import restaurant_recommendations
from tiffinlake.operators.joins import lacking_keys, lookup
from tiffinlake.star import orders
from tiffinlake.star.aggregates import platform_daily
from tiffinlake.star.campaigns import campaign_performance
from tiffinlake.star.events import chat_orders, assign_row_ids
from tiffinlake.star.views import open_star_schema

# Simulate cluster scale: disable automatic broadcast joins and lower the skew threshold to 100 KB.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    execution = df._jdf.queryExecution()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def get_scan_details(df: DataFrame, capsys, field: str) -> list[str]:
    df.explain("formatted")
    return re.findall(rf"{field}: (.*)", capsys.readouterr().out)


@pytest.fixture
def star(spark, small_dir):
    return open_star_schema(spark, small_dir)


@pytest.fixture
def large_cluster(spark):
    session = spark.newSession()
    for conf_key, value in NO_BROADCAST_CONF.items():
        session.conf.set(conf_key, value)
    return session


def test_aggregate_prunes_unused_columns(star, capsys):
    chat_schema, app_schema = get_scan_details(
        platform_daily(star.orders), capsys, "ReadSchema"
    )
    assert chat_schema.count(":") == app_schema.count(":") == 6


def test_action_filter_is_pushed_down(star, capsys):
    (filters,) = get_scan_details(
        chat_orders(star.chat_events), capsys, "PushedFilters"
    )
    assert "EqualTo(event_action,ORDER)" in filters


def test_orders_are_partially_deduplicated_before_single_shuffle(star):
    plan = get_final_plan(star.orders)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_event_times_are_parsed_once(star):
    assert not re.search(r"Filter.*RLIKE", get_final_plan(star.app_events))


def test_assign_row_ids_does_not_sort_or_shuffle_events(star):
    assert not re.search(
        r"Sort|Window|ShuffleQueryStage",
        get_final_plan(assign_row_ids(star.app_events)),
    )


def test_conversion_uses_equi_join_without_python_udfs(star):
    plan = get_final_plan(campaign_performance(star.messages, star.chat_events))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize("join", [lookup, lacking_keys])
def test_skewed_join_key_is_split_across_tasks(large_cluster, join):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = large_cluster.range(300_000, numPartitions=8).withColumns(
        {"key": skewed_key, "payload": F.md5(F.col("id").cast("string"))}
    )
    joined = join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined.select(F.max(F.hash(*joined.columns))))


def test_recommendations_broadcast_rankings_but_not_customer_history(spark, small_dir):
    plan = get_final_plan(restaurant_recommendations(spark, small_dir))
    broadcasts = re.findall(
        r"BroadcastExchange.*?FileScan parquet \S+", plan, re.DOTALL
    )
    assert broadcasts and not any(
        "customer_contact" in subplan for subplan in broadcasts
    )
