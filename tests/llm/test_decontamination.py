"""Test SimHash and Hamming joins against brute force, and leak detection on synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import (
    documents,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.samples import make_df
from tiffinlake.llm import decontamination
from tiffinlake.llm.decontamination import drop_contaminated, find_contamination
from tiffinlake.llm.simhash import MAX_FEATURES, hamming_join, with_simhash
from tiffinlake.sources.exports import read_table


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def test_simhash_is_bitwise_majority_of_hashes(spark, chance):
    hash_arrays = [
        [chance.getrandbits(64) for _ in range(n)]
        for n in range(1, MAX_FEATURES + 1, 2)
    ]
    expected = [
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
        for hashes in hash_arrays
    ]
    df = make_df(
        spark,
        [(list(map(signed, hashes)),) for hashes in hash_arrays],
        "hashes array<long>",
    )
    actual = with_simhash(df, F.col("hashes"), "fingerprint").collect()
    assert [row.fingerprint for row in actual] == list(map(signed, expected))


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_join_returns_each_pair_within_radius_once(spark, chance, radius):
    indexed = [chance.getrandbits(64) for _ in range(20)]
    probes = [
        chance.choice(indexed)
        ^ sum(1 << bit for bit in chance.sample(range(64), flips % 12))
        for flips in range(1200)
    ]
    join_inputs = (
        make_df(spark, enumerate(map(signed, values)), f"{name} long, fingerprint long")
        for name, values in (("probe", probes), ("entry", indexed))
    )
    pairs = product(enumerate(probes), enumerate(indexed))
    distances = (
        (i, j, (probe ^ entry).bit_count()) for (i, probe), (j, entry) in pairs
    )
    assert_same_rows(
        hamming_join(*join_inputs, radius),
        [row for row in distances if row[2] <= radius],
    )


@pytest.mark.parametrize(
    "broadcast_keys", [2_000_000, 30_000], ids=["one-scan", "two-scans"]
)
def test_detects_items_across_lengths_and_offsets(spark, chance, broadcast_keys):
    items = {length: words(chance, length) for length in (*range(5, 46), 300)}
    rows, expected = [], []
    for length, item in items.items():
        for offset in range(8):
            reformatted = "!, ".join(item).upper()
            prefix = make_random_text(chance, offset)
            suffix = make_random_text(chance, offset % 2)
            rows.append((len(rows), f"{prefix}\n{reformatted} {suffix}"))
            expected.append((rows[-1][0], length, 1.0, offset))
        rows.append((len(rows), " ".join(item[::-1])))
        rows.append((len(rows), " ".join(item[: length // 2] + words(chance, 200))))
    matches_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, [(length, " ".join(item)) for length, item in items.items()]),
        broadcast_keys=broadcast_keys,
    )
    assert_same_rows(matches_df, expected)


def test_detects_edited_copies_and_downweights_shared_instructions(spark):
    rng = random.Random(1)
    instruction = words(rng, 60)
    suffixes = [words(rng, 12) for _ in range(30)]
    standalone = words(rng, 60)
    items = [*(instruction + suffix for suffix in suffixes), standalone]
    edited = [
        standalone[:i] + [f"edit{i}"] * (i % 3) + standalone[i + 1 :]
        for i in range(5, 55)
    ]
    texts = [instruction + words(rng, 12), items[0][:-1], *edited]
    matches_df = find_contamination(
        documents(
            spark, [(n, " ".join(words(rng, n) + text)) for n, text in enumerate(texts)]
        ),
        benchmark(spark, enumerate(map(" ".join, items))),
    )

    shared_idf, rare_idf = (
        math.ceil(1000 * math.log1p(len(items) / doc_freq)) for doc_freq in (30, 1)
    )
    expected = [
        (1, 0, (56 * shared_idf + 11 * rare_idf) / (56 * shared_idf + 12 * rare_idf))
    ]
    expected += [(2 + n, 30, 51 / 56) for n in range(len(edited))]
    assert_same_rows(matches_df.drop("first_word"), expected)


def make_corrupted_copies(rng, item: list[str]) -> list[list[str]]:
    """Return synthetic copies of `item` with words replaced, deleted, inserted, repeated or moved."""
    start, end = sorted(rng.sample(range(len(item)), 2))
    copies = [
        item[:start] + ["edit"] + item[start + 1 :],
        item[:start] + item[start + 1 :],
        item[:start] + words(rng, rng.randint(1, len(item) // 2)) + item[start:],
        item[:start] + ["edit"] + item[start + 1 : end] + ["edit"] + item[end + 1 :],
        item[:end] + item[start:],
        item[start:] + item[:start],
        item[len(item) // 7 :],
    ]
    return [
        words(rng, rng.randrange(90)) + copy + words(rng, start % 3) for copy in copies
    ]


def brute_force_leaks(texts, items, size: int, threshold: float) -> list[tuple]:
    def get_shingles(text: list[str]) -> list[tuple]:
        return [tuple(text[i : i + size]) for i in range(len(text) - size + 1)]

    shingle_sets = [set(get_shingles(item)) for item in items]
    doc_freqs = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )
    get_idf = {
        s: math.ceil(1000 * math.log1p(len(items) / n)) for s, n in doc_freqs.items()
    }.get
    leaks = []
    for (doc_id, doc_shingles), (item_id, item_shingles) in product(
        enumerate(map(get_shingles, texts)), enumerate(shingle_sets)
    ):
        window_size = len(items[item_id]) + len(items[item_id]) // 8 * 2 - size + 1
        scores = {
            i: sum(
                map(
                    get_idf,
                    item_shingles.intersection(doc_shingles[i : i + window_size]),
                )
            )
            / sum(map(get_idf, item_shingles))
            for i, shingle in enumerate(doc_shingles)
            if shingle in item_shingles
        }
        if scores and max(scores.values()) >= threshold:
            leaks.append(
                (doc_id, item_id, max(scores.values()), max(scores, key=scores.get))
            )
    return leaks


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.8), (2, 0.6), (1, 0.9)])
def test_detection_of_edited_sample_items_matches_brute_force(
    spark, small_dir, chance, size, threshold
):
    benchmark_rows = read_table(spark, small_dir, "benchmark").collect()
    items = [re.findall(r"[^\W_]+", row.text.lower()) for row in benchmark_rows]
    items += [items[0] + words(chance, 8) for _ in range(3)] + [
        words(chance, 40, kinds=2)
    ]
    texts = [copy for item in items for copy in make_corrupted_copies(chance, item)]
    matches_df = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        threshold=threshold,
        shingle_words=size,
    )
    expected = brute_force_leaks(texts, items, size, threshold)
    assert len(expected) > len(texts) / 2
    assert_same_rows(matches_df, expected)


def test_handles_edge_case_rows(spark, chance):
    item = make_random_text(chance, 20)
    items = [
        (1, item),
        (1, item),
        (None, make_random_text(chance, 9)),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    clean = [(1, None), (2, ""), (3, "yes"), (3, "yes"), (4, "?!")]
    contaminated = [
        (5, item),
        (5, "other"),
        (None, items[2][1]),
        (6, f"{make_random_text(chance, 100_000)} {item}"),
    ]
    docs_df = documents(spark, clean + contaminated)
    result_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    benchmark_df = benchmark(spark, [(1, "a b c d e")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_window_scan_uses_whole_stage_codegen_without_python_udfs(
    spark, small_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    materialized = []
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: materialized.append(df) or df
    )
    find_contamination(
        *(read_table(session, small_dir, name) for name in ("documents", "benchmark"))
    )
    assert not any(
        keyword in get_physical_plan(df)
        for df in materialized
        for keyword in ("Python", "Arrow")
    )

    (scan_df,) = (df for df in materialized if "passage" in df.columns)
    stages = scan_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8000
    )
