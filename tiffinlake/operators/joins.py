"""Null-safe many-to-one joins.

No broadcast hints are used. Spark broadcasts the lookup side if its measured size is under the
session's threshold, and shuffles otherwise. A null-safe join also gets its own shuffle on both
sides, even directly after an aggregation, which is the plan shape that adaptive query execution
needs to split a hot key across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.storage.scratch import materialize


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `table`, which must have one row per key. Unmatched rows get nulls."""
    return _null_safe_join(rows, table, keys, "left")


def inner_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `lookup`, but drop unmatched rows."""
    return _null_safe_join(rows, table, keys, "inner")


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `others`."""
    return _null_safe_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def lacking_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `others` (left anti join)."""
    return _null_safe_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def full_outer_join_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two versions of a table, nesting non-key columns in structs `old` and `new`.

    Both must have the same columns and one row per key. A struct is null if its side lacks the key.
    """
    values = F.struct(*new.drop(*keys).columns)
    left, right = (
        rows.select(
            *(F.col(key).alias(f"_{side}_{key}") for key in keys), values.alias(side)
        )
        for side, rows in (("old", old), ("new", new))
    )
    joined = left.join(
        right, [F.equal_null(f"_old_{key}", f"_new_{key}") for key in keys], "full"
    )
    coalesced_keys = (
        F.coalesce(f"_old_{key}", f"_new_{key}").alias(key) for key in keys
    )
    return joined.select(*coalesced_keys, "old", "new")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never needs a group in one task."""
    rows = materialize(rows)
    return lookup(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def _null_safe_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.equal_null(key, other_key) for key, other_key in key_aliases.items()
    ]
    return rows.join(others.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
