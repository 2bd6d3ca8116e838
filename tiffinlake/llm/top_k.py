"""Exact top-k inner product search by three-phase uniform threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into slices. Each slice yields one list of partial scores, and a row's
score is the sum across lists.

1. Each task selects the top k of each of its local lists. The k-th best score among all selected
   rows is a safe cutoff, since k rows are known to reach it.
2. The cutoff is broadcast. A row can reach it only if some partial score is at least
   cutoff / slices, so each task keeps only the entries that meet that threshold and computes an
   upper bound on their scores.
3. Exact scores are computed for the rows whose upper bound reaches the cutoff.

The vectors are never shuffled: a task emits at most k rows per query, in phases 1 and 3.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName
from tiffinlake.llm.batches import positions_in_runs
from tiffinlake.llm.frames import split_into_blocks
from tiffinlake.operators.rows import top_per_key, union_all
from tiffinlake.storage.scratch import materialize

# Scores stay below this magnitude so that summing bounds does not overflow a long.
_SCORE_LIMIT = 2**60
_MAX_SCORES_PER_BATCH = 1 << 20

# Maps partial scores [list, query, row] to the query and row indices to score exactly.
_Selection = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); null if null, non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _SCORE_LIMIT, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    slices: int = 2,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `id_col` and `score`.

    IDs and components must be integers. Ties go to the smaller ID, and candidates with the query's
    own ID are excluded. A row is ignored if its ID, its vector or a component is null, or if its
    squared norm is at least 2**60. Shorter vectors are zero-padded. Duplicate candidates are kept,
    while queries are deduplicated.

    Queries are broadcast in blocks of at most `block_size`, and each block scans all candidates.
    """
    valid_candidates = materialize(
        _filter_valid_vectors(candidates, id_col, vector_col)
    )
    blocks = split_into_blocks(
        _filter_valid_vectors(queries, id_col, vector_col).distinct(), block_size
    )
    results = union_all(
        materialize(_search_query_block(block, valid_candidates, k, slices))
        for block in blocks
    )
    return results.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.toDF("id", "vector").where(
        F.isnotnull("id") & (squared_norm < _SCORE_LIMIT)
    )


def _search_query_block(
    block: DataFrame, candidates: DataFrame, k: int, slices: int
) -> DataFrame:
    ids, vectors = (column.combine_chunks() for column in block.toArrow().columns)
    num_dims = vectors.value_lengths().to_numpy().max(initial=0)
    search = _QueryBlockSearch(ids.to_numpy(), _to_matrix(vectors, num_dims), k, slices)

    def find_top_k(selector: _Selection, cutoffs: np.ndarray) -> DataFrame:
        scan = partial(search.scan, selector, cutoffs.copy())
        entries = candidates.mapInArrow(
            scan, "query long, query_id long, id long, score long"
        )
        return top_per_key(entries, ["query"], [F.desc("score"), "id"], k, "rank")

    # A cutoff is a score and the highest ID that may tie with it. Initial cutoffs accept all rows.
    cutoffs = np.tile([-_SCORE_LIMIT, np.iinfo(np.int64).max], (len(ids), 1))
    kth = find_top_k(partial(nominees, k), cutoffs).where(F.col("rank") == k).toArrow()
    cutoffs[kth["query"].to_numpy()] = np.column_stack([kth["score"], kth["id"]])
    return find_top_k(partial(contenders, cutoffs[:, 0]), cutoffs)


def nominees(k: int, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the rows in the top k of any partial score list (phase 1)."""
    selected = np.zeros(lists.shape[1:], bool)
    start = max(lists.shape[2] - k, 0)
    for scores in lists:
        np.put_along_axis(
            selected, np.argpartition(scores, start)[:, start:], True, axis=1
        )
    return np.nonzero(selected)


def contenders(cutoffs: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the rows whose score upper bound reaches the cutoff (phase 2).

    Partial scores below the threshold count as threshold - 1 in the bound.
    """
    thresholds = -(-cutoffs // len(lists))
    query_idx, row_idx = np.nonzero((lists >= thresholds[:, None]).any(axis=0))
    upper_bounds = np.maximum(
        lists[:, query_idx, row_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    can_reach_cutoff = upper_bounds >= cutoffs[query_idx]
    return query_idx[can_reach_cutoff], row_idx[can_reach_cutoff]


@dataclass(frozen=True)
class _QueryBlockSearch:
    """Per-partition top-k search for one block of queries."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    slices: int

    def scan(
        self,
        selector: _Selection,
        cutoffs: np.ndarray,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compute exact scores for a partition's selected entries and keep the top k per query."""
        top_k = np.empty((3, 0), np.int64)
        chunk_size = max(_MAX_SCORES_PER_BATCH // max(len(self.ids), 1), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                ids, vectors = batch.slice(start, chunk_size).columns
                partial_scores = self._partial_scores(
                    _to_matrix(vectors, self.vectors.shape[1])
                )
                query_idx, row_idx = selector(partial_scores)
                ids = ids.to_numpy()[row_idx]
                scores = partial_scores[:, query_idx, row_idx].sum(axis=0)
                cutoff, cutoff_id = cutoffs[query_idx].T
                meets_cutoff = (scores > cutoff) | (
                    (scores == cutoff) & (ids <= cutoff_id)
                )
                entries = np.stack([query_idx, ids, scores])[
                    :, meets_cutoff & (ids != self.ids[query_idx])
                ]
                top_k = self._best(np.hstack([top_k, entries]))
        query_idx, ids, scores = top_k
        names = ["query", "query_id", "id", "score"]
        yield pa.record_batch(
            [query_idx, self.ids[query_idx], ids, scores], names=names
        )

    def _partial_scores(self, candidates: np.ndarray) -> np.ndarray:
        """Compute the inner products for each slice.

        Uses float64 for speed when it can represent every intermediate sum exactly.
        """
        max_abs = [
            int(np.abs(matrix).max(initial=0)) for matrix in (self.vectors, candidates)
        ]
        dtype = (
            np.float64
            if max_abs[0] * max_abs[1] * candidates.shape[1] < 2**53
            else np.int64
        )
        parts = (
            np.array_split(matrix.astype(dtype), self.slices, 1)
            for matrix in (self.vectors, candidates)
        )
        return np.array([left @ right.T for left, right in zip(*parts)], np.int64)

    def _best(self, entries: np.ndarray) -> np.ndarray:
        query_idx, ids, scores = entries
        ranked = entries[:, np.lexsort((ids, -scores, query_idx))]
        return ranked[:, positions_in_runs(np.bincount(query_idx)) < self.k]


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    in_bounds = positions_in_runs(lengths) < num_dims
    matrix[np.arange(num_dims) < lengths[:, None]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix
