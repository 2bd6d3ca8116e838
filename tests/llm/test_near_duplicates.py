"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
import time
from itertools import combinations
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_random_text, words
from tiffinlake.llm import near_duplicates
from tiffinlake.llm.near_duplicates import (
    LshForest,
    drop_near_duplicates,
    split_into_leaves,
    near_duplicate_groups,
)


def apply_random_edits(
    chance: random.Random, text: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(
            chance.sample(range(len(text)), num_edits), words(chance, num_edits, "edit")
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(text)]


def brute_force_duplicate_groups(
    rows: list[tuple[int, str]], threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


@pytest.fixture
def families(chance) -> list[tuple[int, str]]:
    """Build star clusters, an edit chain, and pairs around both thresholds, with random IDs."""
    texts = []
    for length, edit_counts in ((130, (1, 2)), (258, (2, 3, 4, 5, 6)), (70, (0, 1))):
        base = words(chance, length)
        texts += [
            base,
            *(
                apply_random_edits(chance, base, chance.choice(edit_counts))
                for _ in range(50)
            ),
        ]
    texts.append(words(chance, 200))
    for _ in range(30):
        texts.append(apply_random_edits(chance, texts[-1], 3))
    for num_shingles in (79, 80, 84, 85) * 5:
        texts += [full_text := words(chance, 104), full_text[: num_shingles + 4]]
    texts += [full_text := words(chance, 140), full_text[:125]]
    return list(zip(chance.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "forest", [LshForest(), LshForest(percent=85, leaf_size=2, tile_size=7)]
)
def test_groups_match_brute_force(spark, families, forest):
    groups_df = near_duplicate_groups(documents(spark, families), forest=forest)
    assert_same_rows(groups_df, brute_force_duplicate_groups(families, forest.percent))


def test_recovers_edges_missed_by_sorted_neighbour_search(spark, families, monkeypatch):
    original_fn = near_duplicates._neighbour_candidates
    monkeypatch.setattr(
        near_duplicates,
        "_neighbour_candidates",
        lambda *args: original_fn(*args).where("high % 3 = 0"),
    )
    groups_df = near_duplicate_groups(
        documents(spark, families), forest=LshForest(tile_size=7)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(families, 80))


def test_candidate_count_is_linear_in_group_size(spark, chance, monkeypatch):
    base = words(chance, 100)
    candidate_counts = []
    original_fn = near_duplicates._confirmed

    def record_candidate_count(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_candidate_count)
    texts = [apply_random_edits(chance, base, 2) for _ in range(1500)] + [base] * 1500
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(docs_df, forest=LshForest(tile_size=100))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(candidate_counts) < 5 * 1500


def test_skips_comparing_pages_that_share_only_a_template(spark, chance, monkeypatch):
    template = make_random_text(chance, 100)
    visitor_ids = set()
    original_fn = near_duplicates._with_visitors

    def record_visitor_ids(*args):
        flagged_df = original_fn(*args)
        visitor_ids.update(
            row.id for row in flagged_df.where("is_visitor AND strays > 5").collect()
        )
        return flagged_df

    monkeypatch.setattr(near_duplicates, "_with_visitors", record_visitor_ids)
    rows = [
        (n, f"{template} {make_random_text(chance, 30, f'page{n}')}")
        for n in range(600)
    ]
    rows += [
        (600, template),
        (601, f"{template} {make_random_text(chance, 20)}"),
        (602, f"{rows[0][1]} more"),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, rows), forest=LshForest(tile_size=5)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows, 80))
    assert visitor_ids == {0, 600, 602}


def test_completed_steps_clean_up_shuffle_files(spark, families, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))
    leaked_files = []
    original_fn = near_duplicates._members

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def record_leaked_files(shingle_sets):
        existing_files = list_shuffle_files()
        members = original_fn(shingle_sets)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_files.append(list_shuffle_files() - existing_files)
        return members

    monkeypatch.setattr(near_duplicates, "_members", record_leaked_files)
    near_duplicate_groups(documents(spark, families))
    assert leaked_files == [set()]


def test_visitor_selection_does_not_shuffle_bitmaps(spark, families, monkeypatch):
    input_columns = []
    original_fn = near_duplicates._with_visitors

    def record_input_columns(df, *args):
        input_columns.extend(df.columns)
        return original_fn(df, *args)

    monkeypatch.setattr(near_duplicates, "_with_visitors", record_input_columns)
    assert_same_rows(
        near_duplicate_groups(documents(spark, families)),
        brute_force_duplicate_groups(families, 80),
    )
    assert input_columns and "bitmap" not in input_columns


def test_only_oversized_buckets_are_split_further():
    signatures = [0x10000, 0x1F000, 0x21000, 0x21100, 0x22000, *[0x30000] * 3]
    assert list(map(list, split_into_leaves(signatures, range(8), 2))) == [
        [0, 1],
        [2, 3],
        [4],
        [5, 6],
        [7],
    ]


def test_handles_edge_case_rows(spark, chance):
    long_text = make_random_text(chance, 150_000)
    expected = [(1, None), (2, None), (3, ""), (4, " \n")]
    expected += [(5, "A b"), (7, "b a"), (8, "É"), (9, "é")]
    expected += [
        (None, "A b"),
        (None, "A b"),
        (10, long_text),
        (12, "another"),
        (14, "a\u00a0b"),
    ]
    duplicates = [
        (6, " a\tB\v"),
        (11, f"{long_text} more"),
        (12, "twice"),
        (13, "twice"),
        (5, "A b"),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
