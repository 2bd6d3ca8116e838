"""Tests for weighted shard assignment, rebalancing, slot numbering and output files."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import documents, get_physical_plan
from tiffinlake.llm.sharding import Shard, ShardTree, assign_shards, write_shards

NUM_KEYS = 40_000
EIGHT_SHARD_TREE = ShardTree.regular(8)
NINTH_SHARD = Shard("region-0", "rack-1", 8)


def moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    assignments_df = (
        spark.range(NUM_KEYS)
        .select(old_tree.shard_of("id"), new_tree.shard_of("id"))
        .toDF("old", "new")
    )
    counts = assignments_df.groupBy("old", "new").count().collect()
    return Counter({(old, new): count for old, new, count in counts if old != new})


def test_keys_are_distributed_in_proportion_to_shard_weight(spark):
    shard_specs = [
        ("eu", "a", 1),
        ("eu", "a", 3),
        ("eu", "b", 0.5),
        ("us", "a", 2),
        ("asia", "z", 3.5),
    ]
    tree = ShardTree(
        [
            Shard(region, rack, 10 * i, w)
            for i, (region, rack, w) in enumerate(shard_specs)
        ]
    )
    counts = dict(spark.range(NUM_KEYS).groupBy(tree.shard_of("id")).count().collect())
    assert counts == pytest.approx(
        {s.number: NUM_KEYS * s.weight / 10 for s in tree.shards}, rel=0.06
    )


def test_adding_region_moves_proportional_share_of_keys_only_to_new_region(spark):
    moved = moves(spark, EIGHT_SHARD_TREE, ShardTree.regular(9))
    assert set(moved) == {(shard, 8) for shard in range(8)}
    assert moved.total() == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtree(spark):
    region_weights = {("region-0",): 4}
    rack_weights = {("region-0", "rack-1"): 2}
    region_moves = moves(
        spark,
        EIGHT_SHARD_TREE,
        ShardTree([*EIGHT_SHARD_TREE.shards, NINTH_SHARD], region_weights),
    )
    assert {old for old, _ in region_moves} == {0, 1, 2, 3}
    assert {new for _, new in region_moves} == {2, 3, 8}
    rack_moves = moves(
        spark,
        EIGHT_SHARD_TREE,
        ShardTree(
            [NINTH_SHARD, *EIGHT_SHARD_TREE.shards[::-1]], region_weights | rack_weights
        ),
    )
    assert set(rack_moves) == {(2, 8), (3, 8)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    edge_cases = [
        (None, None),
        (None, ""),
        (1, "long " * 100_000),
        *[(2, "repeated")] * 300,
    ]
    docs_df = documents(spark, [*((n, "text") for n in range(3, 600)), *edge_cases])
    sharded_df = assign_shards(
        docs_df, EIGHT_SHARD_TREE, tie_breakers=["text"], cells=16
    )
    repartitioned_df = assign_shards(
        docs_df.repartition(5), EIGHT_SHARD_TREE, tie_breakers=["text"], cells=16
    )
    assert sharded_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        sharded_df
    )

    slots_by_shard = defaultdict(list)
    sharded_rows = sharded_df.collect()
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert len(sharded_rows) == 900
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_same_rows(repartitioned_df, sharded_rows)


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so tests can inspect shuffle partition sizes."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_hot_key_slot_numbering_is_spread_across_tasks(spark, small_tasks):
    skewed_df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    sharded_df = assign_shards(skewed_df, EIGHT_SHARD_TREE, run_rows=50)
    hot_key_rows = (
        sharded_df.withColumn("task", F.spark_partition_id())
        .where(F.isnull("doc_id"))
        .collect()
    )
    assert (
        len({row.slot for row in hot_key_rows}) == 1000
        and len({row.shard for row in hot_key_rows}) == 1
    )
    assert max(Counter(row.task for row in hot_key_rows).values()) < 350
    assert_same_rows(
        sharded_df, assign_shards(skewed_df.coalesce(1), EIGHT_SHARD_TREE).collect()
    )


def test_files_contain_consecutive_slots(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50), ShardTree.regular(2), "id")
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    tables_by_path = {
        path: pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")
    }
    for path, table in tables_by_path.items():
        first_slot = 10 * int(path.parent.name.removeprefix("chunk="))
        assert table["slot"].to_pylist() == list(
            range(first_slot, first_slot + len(table))
        )
    assert sorted(
        n for table in tables_by_path.values() for n in table["id"].to_pylist()
    ) == list(range(50))


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(documents(spark, []), EIGHT_SHARD_TREE).collect() == []
    for shards in ([], [NINTH_SHARD, NINTH_SHARD], [Shard("a", "b", 0, weight=0)]):
        with pytest.raises(ValueError):
            ShardTree(shards)
