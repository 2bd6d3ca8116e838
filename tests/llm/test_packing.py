"""Test sequence packing: constraints, bin selection, utilization and token round trips."""

from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import make_random_text, with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm.packing import (
    END_OF_TEXT,
    assemble_sequences,
    pack,
    pack_texts,
    tokenize_words,
)


def pack_and_collect_bins(spark, rows, **pack_kwargs) -> list[list]:
    docs_df = make_df(
        spark, rows, "doc_id long, length long, origin string, family long"
    )
    bins = defaultdict(list)
    packed_df = pack(
        with_conflicting_columns(docs_df), "length", "origin", "family", **pack_kwargs
    )
    for piece in packed_df.collect():
        bins[piece.bin_id].append(piece)
    return [
        sorted(pieces, key=lambda piece: piece.bin_offset) for pieces in bins.values()
    ]


def test_assigns_piece_to_best_fit_bin_without_conflicts(spark):
    rows = [
        (1, 80, "a", 1),
        (2, 75, "b", 2),
        (3, 70, "c", 3),
        (4, 60, "d", 4),
        (5, 20, "a", 2),
    ]
    rows += [(6, 15, None, None), (7, 5, None, None)]
    bins = pack_and_collect_bins(spark, rows, capacity=100)
    doc_ids_per_bin = sorted(
        sorted(piece.doc_id for piece in pieces) for pieces in bins
    )
    assert doc_ids_per_bin == [[1, 6, 7], [2], [3, 5], [4]]


@pytest.mark.parametrize("per_source", [1, 2])
def test_satisfies_constraints_with_near_optimal_bin_count_under_skew(
    spark, chance, per_source
):
    rows = [
        (
            n,
            chance.randrange(1, 60),
            f"s{n % 50}" if n % 3 else "hot",
            n if n % 7 else -1,
        )
        for n in range(6000)
    ]
    bins = pack_and_collect_bins(
        spark, rows, capacity=128, per_source=per_source, pool_size=1500
    )
    assert_same_rows(
        [(p.doc_id, p.n_tokens, p.source, p.cluster) for b in bins for p in b], rows
    )
    for pieces in bins:
        sizes = [piece.n_tokens for piece in pieces]
        assert sum(sizes) <= 128
        assert [piece.bin_offset for piece in pieces] == [
            sum(sizes[:n]) for n in range(len(sizes))
        ]
        assert max(Counter(piece.source for piece in pieces).values()) <= per_source
        assert len({piece.cluster for piece in pieces}) == len(pieces)
    min_bins = max(sum(row[1] for row in rows) / 128, 2000 / per_source)
    assert len(bins) <= 1.03 * min_bins


def test_distributes_heavily_duplicated_row_across_pools(spark):
    rows = [(n, 10 + n % 40, f"s{n % 50}", n) for n in range(2000)] + [
        (None, 7, "hot", -1)
    ] * 1003
    pieces = [
        p
        for b in pack_and_collect_bins(spark, rows, capacity=128, pool_size=300)
        for p in b
    ]
    assert_same_rows(
        [(p.doc_id, p.n_tokens, p.source, p.cluster) for p in pieces], rows
    )
    assert len({piece.bin_id for piece in pieces if piece.cluster == -1}) == 1003
    pool_sizes = Counter(piece.bin_id >> 32 for piece in pieces)
    assert max(pool_sizes.values()) < 1.2 * 300


def test_tokens_round_trip_for_edge_case_rows(spark, chance):
    rows = [(1, None, "a"), (2, "", None), (None, "x\ty", "b"), (3, "same one", "c")]
    rows += [
        (3, "same one", "c"),
        (4, make_random_text(chance, 50_000), "a"),
        (5, make_random_text(chance, 99), "d"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    packed_df = pack_texts(docs_df, capacity=100)
    sequences = dict(
        assemble_sequences(packed_df, docs_df, tokenize_words("text")).collect()
    )

    restored = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.first_token):
        restored[piece.doc_id] += sequences[piece.bin_id][piece.bin_offset :][
            : piece.n_tokens
        ]
    expected = {
        doc_id: [*(text or "").split(), END_OF_TEXT] for doc_id, text, _ in rows
    }
    assert restored == expected | {3: expected[3] * 2}
    assert all(
        tokens.count("same") <= 1 and len(tokens) <= 100
        for tokens in sequences.values()
    )


def test_handles_rows_without_tokens_and_empty_input(spark):
    (pieces,) = pack_and_collect_bins(
        spark, [(1, None, None, None), (2, -4, None, None), (3, 0, None, None)]
    )
    assert [piece.n_tokens for piece in pieces] == [0, 0, 0]
    assert pack_and_collect_bins(spark, []) == []
