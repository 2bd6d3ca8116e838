"""Parallel parsing of arbitrarily large CSV files, split into blocks of lines.

A quoted field may span lines, so a block can start mid-record. Each block is flagged with whether
it would end inside quotes for both possible starting states. A window pass over the two flags
resolves each block's actual starting state, and the remainder of a split record is then reassigned
to the block where that record starts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.sources.csv_text import (
    parse_csv_lines,
    ends_inside_quotes,
    quoted_record_remainder_length,
)
from tiffinlake.storage.scratch import materialize

LINES_PER_BLOCK = 4096


def split_bytes_into_blocks(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split each upload's `file_bytes` into rows of `upload_seq`, `block` and `text`.

    Blocks are extracted in one pass to avoid holding a large file as millions of separate lines.
    """
    text = F.col("file_bytes").cast("string")
    block_pattern = rf"((?:[^\n]*\n){{0,{lines_per_block - 1}}}+[^\n]*)\n?"
    block_texts = F.regexp_extract_all(text, F.lit(block_pattern), 1)
    blocks_or_null = F.when(F.is_valid_utf8(text), block_texts).otherwise(
        F.array(F.lit(None))
    )
    return files.select(
        "upload_seq", F.posexplode(blocks_or_null).alias("block", "text")
    )


def group_lines_into_blocks(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Group `line` values into blocks within each file `split`, ordered by `line_id`."""
    block = F.struct("split", F.expr(f"line_id DIV {lines_per_block} AS place")).alias(
        "block"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    return lines.groupBy("upload_seq", block).agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Parse each block's `text` into `lines`, the fields of the records that start in that block.

    A file has a block with null `lines` if and only if `parse_csv_lines` would reject the file.
    """
    text = F.col("text")
    terminated_text = F.when(F.is_valid_utf8(text), F.concat(text, F.lit("\n")))
    annotated = materialize(
        blocks.withColumn("text", terminated_text).select(
            "*",
            ends_inside_quotes(text).alias("opens"),
            ends_inside_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
            quoted_record_remainder_length(text).alias("rest"),
        )
    )
    offset = F.col("cut")
    fragments = F.array(
        F.struct(
            F.col("last_owner").alias("owner"), F.left(text, offset).alias("piece")
        ),
        F.struct(
            F.col("block").alias("owner"), F.substr(text, offset + 1).alias("piece")
        ),
    )
    # Only a file's first block may start with a byte order mark. Prepend a newline to the others
    # so that a leading U+FEFF is preserved as data.
    bom_guard = F.when(F.bool_or(F.isnull("last_owner")), "").otherwise("\n")
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"], ""
    )
    return (
        annotated.join(
            _resolve_record_boundaries(annotated.drop("text")), ["upload_seq", "block"]
        )
        .select("upload_seq", "block", "last_owner", F.inline(fragments))
        .where(F.isnotnull("owner") & ~F.col("piece").eqNullSafe(""))
        .groupBy("upload_seq", "owner")
        .agg(
            F.when(
                F.bool_and(F.isnotnull("piece")), F.concat(bom_guard, merged_text)
            ).alias("text")
        )
        .select(
            "upload_seq",
            F.col("owner").alias("block"),
            parse_csv_lines("text").alias("lines"),
        )
    )


def _resolve_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute how many leading characters of each block belong to an earlier block, and which one.

    A block either resets the quote state to a fixed value, preserves it, or inverts it. Its
    starting state therefore follows from the most recent reset and the parity of later inversions.
    """
    file_window = Window.partitionBy("upload_seq").orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    inversion_count = F.count_if(F.col("opens") & ~F.col("stays_open")).over(preceding)
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens") != F.col("inverted")
    )
    starts_in_quotes = F.coalesce(
        F.last(reset_state, True).over(preceding), F.lit(False)
    ) != F.col("inverted")
    has_record_start = ~F.col("inside") | F.isnotnull("rest")
    return (
        blocks.withColumn("inverted", inversion_count % 2 == 1)
        .withColumn("inside", starts_in_quotes)
        .select(
            "upload_seq",
            "block",
            F.when(F.col("inside"), F.coalesce("rest", F.lit(2**31 - 2)))
            .otherwise(0)
            .alias("cut"),
            F.max(F.when(has_record_start, F.col("block")))
            .over(preceding)
            .alias("last_owner"),
        )
    )
