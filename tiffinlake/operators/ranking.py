"""Full rankings by a count column, without sorting a whole group in one task.

Counts that sum to n have fewer than sqrt(2n) distinct values, so a group's histogram of counts
stays small however many rows the group has. Each row's rank is derived from that histogram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.operators.joins import lookup

# Number of shards that rows with the same count are hashed into before being numbered.
_TIE_SHARDS = 64


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending count, like SQL `RANK`. Reads `df` twice."""
    return _with_rank_offset(df, keys, [count_col], output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def number_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, highest count first. Reads `df` twice.

    Ties are broken arbitrarily but deterministically by `id_col`, which must be unique per group.
    """
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(id_col), F.lit(_TIE_SHARDS)))
    shard_row_number = F.row_number().over(
        Window.partitionBy(*keys, count_col, "_shard").orderBy(id_col)
    )
    with_offsets = _with_rank_offset(sharded, keys, [count_col, "_shard"], output_col)
    return with_offsets.withColumn(
        output_col, F.col(output_col) + shard_row_number
    ).drop("_shard")


def _with_rank_offset(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    offsets = (
        df.groupBy(*keys, *order_by)
        .agg(F.count("*").alias("_rows"))
        .select(
            *keys,
            *order_by,
            (F.sum("_rows").over(window) - F.col("_rows")).alias(output_col)
        )
    )
    return lookup(df, offsets, [*keys, *order_by])
