"""DataFrame helpers that limit how much data is broadcast, collected or held by one task."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffinlake.functions import ColumnOrName, as_column
from tiffinlake.llm.batches import sanitize_text
from tiffinlake.operators.numbering import number_rows
from tiffinlake.operators.rows import top_per_key
from tiffinlake.session import constant_frame
from tiffinlake.storage.scratch import materialize

# Broadcast up to this many ids to avoid shuffling the texts they filter.
BROADCAST_IDS = 1_000_000

_ROWS_PER_BATCH = 10_000


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` to a scratch table and return it with its row count."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized, observation.get["rows"]


def semi_join_ids(
    rows: DataFrame, ids: DataFrame, id_col: str, at_most: int | None = None
) -> DataFrame:
    """Keep rows whose `id_col` is in the single-column DataFrame `ids`, using null-safe equality.

    The ids are materialized and counted first, unless `at_most` gives an upper bound on the count.
    """
    return _filter_by_ids(rows, ids, id_col, "left_semi", at_most)


def anti_join_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Drop rows whose `id_col` is in `ids`; the complement of `semi_join_ids`."""
    return _filter_by_ids(rows, ids, id_col, "left_anti", None)


def split_into_blocks(rows: DataFrame, size: int) -> list[DataFrame]:
    """Split `rows` into the fewest DataFrames of at most `size` rows, returning at least one."""
    materialized, row_count = materialize_and_count(
        rows.withColumn("_row", F.monotonically_increasing_id())
    )
    if row_count <= size:
        return [materialized.drop("_row")]
    numbered = materialize(number_rows(materialized, "_row", "_place").drop("_row"))
    return [
        numbered.where(F.col("_place").between(start, start + size - 1)).drop("_place")
        for start in range(0, row_count, size)
    ]


def collect_most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the highest `count`, descending. Scans `counts` twice.

    The cutoff comes from a histogram, so no task ranks all keys. Tied keys are either all included
    or all excluded.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("keys"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["keys"].to_numpy()) <= limit
    ]
    most_frequent = counts.where(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    return most_frequent.toArrow().sort_by(
        [("count", "descending"), (key, "ascending")]
    )


def sample_excerpts(
    rows: DataFrame,
    text: str,
    label: ColumnOrName,
    per_label: int,
    length: int,
    max_labels: int,
) -> dict[str, list[str]]:
    """Sample `length`-character excerpts from up to `per_label` distinct texts per non-null label.

    Sampling is deterministic: text selection and excerpt offsets depend only on the texts.
    """
    texts = rows.select(
        as_column(label).alias("label"), sanitize_text(text).alias("text")
    )
    texts = texts.where(F.isnotnull("label") & (F.col("text") != ""))
    texts = texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    label_counts = (
        texts.groupBy("label").agg(F.approx_count_distinct("draw")).take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"more than {max_labels} different labels")

    # Prefilter at twice the target fraction, so each label's group stays small at any input size.
    fractions = (
        {"label": name, "share": 2 * per_label / max(count, 1)}
        for name, count in label_counts
    )
    fractions = constant_frame(
        rows.sparkSession, fractions, "label string, share double"
    )
    start = F.col("draw") % F.greatest(F.length("text") - length + 1, F.lit(1)) + 1
    candidates = (
        texts.join(F.broadcast(fractions), "label")
        .where(F.col("draw") / 2.0**63 <= F.col("share"))
        .select(
            "label",
            "draw",
            F.substr("text", start.cast("int"), F.lit(length)).alias("text"),
        )
        .distinct()
    )
    excerpts_by_label: dict[str, list[str]] = {}
    for row in sorted(
        top_per_key(candidates, ["label"], ["draw"], per_label, "place").collect()
    ):
        excerpts_by_label.setdefault(row.label, []).append(row.text)
    return excerpts_by_label


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    func: Callable[[list], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group's rows as sorted named tuples. The caller must limit group size.

    Unlike a grouped map, this sends many groups per batch, reducing overhead for small groups.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    columns = rows.columns

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        records = (
            row
            for batch in batches
            for row in map(record_type, *batch.to_pydict().values())
        )
        groups = groupby(records, attrgetter(*keys))
        results = (result for _, group in groups for result in func(list(group)))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(process_partition, schema)


def _filter_by_ids(
    rows: DataFrame, ids: DataFrame, id_col: str, how: str, at_most: int | None
) -> DataFrame:
    ids = ids.toDF("id")
    if at_most is None:
        ids, at_most = materialize_and_count(ids)
    hinted_ids = F.broadcast(ids) if at_most <= BROADCAST_IDS else ids
    return rows.join(hinted_ids, rows[id_col].eqNullSafe(ids["id"]), how)
