"""Gap-free row numbers and prefix sums over a whole table, without a global sort.

Both order rows by a unique 64-bit position and bucket them by its high bits. This bounds the size
of every bucket however the positions are distributed. Nothing depends on partitioning or sampling,
so results are deterministic across task retries.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.session import constant_frame
from tiffinlake.storage.scratch import materialize

# A block holds at most 2**16 positions, and a bitmap word 2**6.
BLOCK_BITS = 16
_WORD_BITS = 6

# Maximum number of block totals to sum on the driver; beyond this they are summed recursively.
MAX_DRIVER_BLOCKS = 1_000


def number_rows(
    df: DataFrame,
    position_col: str,
    output_col: str,
    start: int = 0,
    watermark: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_col`, ordered by `position_col`.

    If `watermark` is set, only rows numbered above it are returned; the second pass skips the rest.

    An eager first pass builds a bitmap of the positions, with the count of set bits before each
    64-bit word. A row's number is that count plus the lower set bits in its word. The rows are
    never sorted, and are not shuffled as long as the bitmap is small enough to broadcast.
    """
    bit_offset_sql = f"CAST(`{position_col}` & {2**_WORD_BITS - 1} AS INT)"
    bit_mask = F.expr(f"shiftleft(1L, {bit_offset_sql})")
    with_word = df.withColumn("_word", F.shiftright(position_col, _WORD_BITS))
    bitmap = materialize(
        with_word.groupBy("_word").agg(F.bit_or(bit_mask).alias("_bits"))
    )
    index = with_prefix_sum(bitmap, "_word", F.bit_count("_bits"), "_before", start)
    row_number = F.expr(
        f"_before + bit_count(_bits & ~shiftleft(-1L, {bit_offset_sql}))"
    ).alias(output_col)
    if watermark is None or watermark < start:
        return with_word.join(materialize(index), "_word").select(
            *df.columns, row_number
        )

    pruned_index = materialize(
        index.where(F.col("_before") + F.bit_count("_bits") - 1 > watermark)
    )
    min_position = pruned_index.select(F.shiftleft(F.min("_word"), _WORD_BITS)).first()[
        0
    ]
    candidates = with_word.where(F.col(position_col) >= min_position)
    return (
        candidates.join(pruned_index, "_word")
        .select(*df.columns, row_number)
        .where(F.col(output_col) > watermark)
    )


def with_prefix_sum(
    df: DataFrame, position_col: str, weight: Column, output_col: str, start: int = 0
) -> DataFrame:
    """Add `output_col`: `start` plus the sum of `weight` over all rows at lower positions.

    `weight` must not be null. Eagerly reads `df` once to compute the block totals.
    """
    with_block = df.withColumn("_block", position_block(position_col))
    block_totals = with_block.groupBy(F.col("_block").alias("block")).agg(
        F.sum(weight).alias("weight")
    )
    window = Window.partitionBy("_block").orderBy(position_col)
    prefix_sum = F.col("_offset") + F.sum(weight).over(window) - weight
    offsets = _block_offsets(block_totals, start).toDF("_block", "_offset")
    return with_block.join(offsets, "_block").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def position_block(position_col: str) -> Column:
    """Return the block ID of a position. Block IDs preserve position order."""
    return F.shiftright(position_col, BLOCK_BITS)


def _block_offsets(block_totals: DataFrame, start: int) -> DataFrame:
    first_blocks = block_totals.orderBy("block").take(MAX_DRIVER_BLOCKS + 1)
    if len(first_blocks) > MAX_DRIVER_BLOCKS:
        with_offsets = with_prefix_sum(
            materialize(block_totals), "block", F.col("weight"), "offset", start
        )
        return with_offsets.drop("weight")
    offsets = accumulate((row.weight for row in first_blocks), initial=start)
    return constant_frame(
        block_totals.sparkSession,
        (
            {"block": row.block, "offset": offset}
            for row, offset in zip(first_blocks, offsets)
        ),
        "block bigint, offset bigint",
    )
