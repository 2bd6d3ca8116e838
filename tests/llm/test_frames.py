"""Test the DataFrame helpers on both sides of their broadcast and collect limits."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import documents, get_physical_plan
from tests.samples import make_df
from tiffinlake.llm import frames


@pytest.mark.parametrize("bound", [1, 2])
def test_anti_join_broadcasts_ids_only_within_limit(spark, monkeypatch, bound):
    monkeypatch.setattr(frames, "BROADCAST_IDS", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = documents(session, [(1, "a"), (2, "b"), (None, "c")])
    result_df = frames.anti_join_ids(
        docs_df, make_df(session, [(1,), (None,)], "any long"), "doc_id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == (bound == 2)
    assert result_df.columns == docs_df.columns and [
        row.text for row in result_df.collect()
    ] == ["b"]


def test_split_into_blocks_caps_size_and_preserves_row_count(spark):
    blocks = [
        block.collect()
        for block in frames.split_into_blocks(spark.range(10).select(F.lit(1)), 4)
    ]
    assert list(map(len, blocks)) == [4, 4, 2]


def test_collect_most_frequent_excludes_keys_tied_across_cutoff(spark):
    counts_df = make_df(spark, zip("abcde", (1, 5, 3, 3, 9)), "key string, count long")
    assert frames.collect_most_frequent(counts_df, "key", 3)["key"].to_pylist() == [
        "e",
        "b",
    ]
    assert frames.collect_most_frequent(counts_df, "key", 4)["key"].to_pylist() == [
        "e",
        "b",
        "c",
        "d",
    ]


def test_sample_excerpts_enforces_limits_and_keeps_label_with_only_duplicates(spark):
    data = [("many", f"text number {n}") for n in range(500)] + [
        ("copies", "the same")
    ] * 500
    data = make_df(
        spark, [*data, (None, "x"), ("empty", None)], "kind string, text string"
    )
    sample = frames.sample_excerpts(
        data, "text", "kind", per_label=10, length=8, max_labels=2
    )
    assert (
        sample["copies"] == ["the same"] and list(map(len, sample["many"])) == [8] * 10
    )
    with pytest.raises(ValueError, match="labels"):
        frames.sample_excerpts(
            data, "text", "kind", per_label=10, length=8, max_labels=1
        )


def test_map_groups_does_not_split_groups_at_batch_boundaries(spark):
    df = spark.range(30_000).withColumn("key", F.col("id") % 2)
    result_df = frames.map_groups(
        df,
        ["key"],
        ["id"],
        lambda group: [(group[0].id, len(group))],
        "first long, rows long",
    )
    assert_same_rows(result_df, [(0, 15_000), (1, 15_000)])
