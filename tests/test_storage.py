"""Test warehouse tables, weekly partitioning, scratch storage and checkpoints."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import make_df
from tiffinlake.plans.compaction import compact, compaction_steps
from tiffinlake.session import default_setting, run_concurrently
from tiffinlake.star.tables import APPEND, Table
from tiffinlake.storage import scratch
from tiffinlake.storage.sections import PartitionedTable, week_partition_value
from tiffinlake.storage.warehouse import Warehouse

MONDAY = date(2026, 1, 5)
NEXT_MONDAY = date(2026, 1, 12)


def ids(warehouse: Warehouse) -> list[int]:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return sorted(row.id for row in reopened.read("numbers", "id bigint").collect())


def test_append_adds_rows_and_retry_overwrites_previous_attempt(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(5, 9), part="second")
    warehouse.append("numbers", spark.range(5, 7), part="second")
    assert ids(warehouse) == [0, 1, 5, 6]
    warehouse.append("numbers", spark.range(0), part="second")
    assert ids(warehouse) == [0, 1]


def test_replace_can_read_target_table_and_skips_empty_input(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.withColumn("id", F.col("id") + 10))
    warehouse.replace("numbers", spark.range(0))
    assert ids(warehouse) == [10, 11]
    assert snapshot_df.count() == 2
    assert len(warehouse.unused_folders("numbers")) == 2


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(8).where(
        F.assert_true(F.col("id") < 7, "planned failure").isNull()
    )
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace("numbers", failing_df)
    assert ids(warehouse) == [0, 1]
    warehouse.replace("numbers", spark.range(1))
    assert ids(warehouse) == [0]


def test_reading_missing_table_requires_schema(warehouse):
    assert ids(warehouse) == []
    with pytest.raises(LookupError):
        warehouse.read("numbers")


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(spark, warehouse):
    schema = "key string, day date"
    table = PartitionedTable(warehouse, "dated", week_partition_value("day"))
    table.upsert(
        make_df(spark, [("a", MONDAY), ("b", NEXT_MONDAY), ("c", None)], schema),
        ["key"],
    )
    undated_part = warehouse.parts("dated")[".undated"]

    updates_df = make_df(spark, [("a", NEXT_MONDAY)], schema)
    for _ in range(2):
        table.upsert(updates_df, ["key"], sections=[str(MONDAY), str(NEXT_MONDAY)])
    stored_df = Warehouse(spark, warehouse.root).read("dated")
    assert_same_rows(stored_df, [("a", NEXT_MONDAY), ("b", NEXT_MONDAY), ("c", None)])
    assert warehouse.parts("dated")[".undated"] == undated_part


def test_schema_evolution_adds_but_never_drops_columns(spark, warehouse):
    for row, schema in (
        ((1,), "id long"),
        ((2, "b"), "id long, note string"),
        ((3,), "id long"),
    ):
        warehouse.append("numbers", make_df(spark, [row], schema))
    stored_df = Warehouse(spark, warehouse.root).read("numbers")
    assert_same_rows(stored_df, [(1, None), (2, "b"), (3, None)])


def test_compaction_preserves_rows_at_every_step_and_skips_latest_load(
    spark, warehouse
):
    fact = Table("dated", APPEND, dated_by="day")
    schema = "load string, day date"
    load_days = {
        "a": [MONDAY, None],
        "b": [MONDAY, NEXT_MONDAY],
        "c": [NEXT_MONDAY],
        "d": [MONDAY],
    }
    loads = {
        load_id: [(load_id, day) for day in days] for load_id, days in load_days.items()
    }
    all_rows = [row for rows in loads.values() for row in rows]
    for load_id, rows in loads.items():
        fact.store(warehouse, make_df(spark, rows, schema), load_id)

    for _ in compaction_steps(warehouse, fact, loads_per_step=2):
        assert_same_rows(warehouse.read("dated"), all_rows)
    assert set(warehouse.parts("dated")) == {
        "d",
        f".{MONDAY}",
        f".{NEXT_MONDAY}",
        ".undated",
    }
    assert_same_rows(fact.by_week(warehouse).read([str(NEXT_MONDAY)]), all_rows[3:5])
    for load_id in "cd":
        fact.store(warehouse, make_df(spark, loads[load_id], schema), load_id)

    compact(warehouse, fact, newest_too=True)
    compacted = warehouse.parts("dated")
    compact(warehouse, fact, newest_too=True)
    assert warehouse.parts("dated") == compacted and len(compacted) == 3
    assert_same_rows(warehouse.read("dated"), all_rows)


def test_scratch_tables_are_written_to_shared_session_directory(spark, tmp_path):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    if shared_dir is None:
        shared_dir = str(tmp_path)
        spark.sparkContext.setCheckpointDir(shared_dir)
    stored_df = scratch.materialize(spark.range(3))
    assert stored_df.count() == 3
    assert all(
        shared_dir.removeprefix("file:") in path for path in stored_df.inputFiles()
    )


def test_concurrent_actions_all_finish_before_error_is_raised(spark, tmp_path):
    marker = Path(tmp_path, "finished")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, marker.touch])
    assert marker.exists()


def test_partitioned_write_avoids_sort_with_default_config(spark, warehouse):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    try:
        df = spark.range(90).withColumn("week", F.col("id") % 9)
        warehouse.replace_parts("weekly", df, "week", ())
        assert spark.conf.get(conf_key, None) is None
    finally:
        spark.conf.set(conf_key, original_value)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_same_rows(
        warehouse.read("weekly", parts=["4"]), [(n,) for n in range(4, 90, 9)]
    )


def test_default_setting_spans_overlapping_contexts_and_respects_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first_context = default_setting(session, conf_key, "5")
    first_context.__enter__()
    with default_setting(session, conf_key, "5"):
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "7")
    with default_setting(session, conf_key, "5"):
        assert session.conf.get(conf_key) == "7"
    assert session.conf.get(conf_key) == "7"


def test_dictionary_encoding_is_used_for_labels_but_not_ids(spark, warehouse):
    df = spark.range(200, numPartitions=1).selectExpr(
        "'A1' AS order_id", "'app' AS platform"
    )
    warehouse.replace_parts("weekly", df.withColumn("week", F.lit(1)), "week", ())
    copies = (
        warehouse.read("weekly"),
        warehouse.append("whole", df),
        scratch.materialize(df),
    )
    for stored_df in copies:
        (path,) = stored_df.inputFiles()
        row_group = pq.read_metadata(path.removeprefix("file://")).row_group(0)
        assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [
            False,
            True,
        ]
        assert_same_rows(stored_df, df)
