"""Sharding by a weighted hash tree of regions, racks and shards, with built-in functions only.

Each level uses weighted rendezvous hashing: every child of the current node gets an exponentially
distributed score from a hash of the key and its name, with its weight as the rate, and the lowest
score is selected. Selection is thus proportional to weight, and no score depends on another child.
When weights change, keys move only into or out of the subtrees whose weights changed. The approach
follows CRUSH (Weil et al., 2006).
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column
from tiffinlake.storage.scratch import materialize

_LEVELS = ("region", "rack", "shard")
_CHILDREN_SCHEMA = "array<array<struct<name:string,weight:double,node:int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack names are scoped to their region."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A weighted hierarchy of regions, racks and shards.

    A region's or rack's weight is the sum of its children's, unless `pinned` overrides its path.

    Adding a region moves keys only into that region. Adding a shard to a rack whose weight and
    region weight are both pinned moves keys only into that shard, and only from the same rack.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError("a tree needs shards, each with a number of its own")
        if min([*self.pinned.values(), *(shard.weight for shard in self.shards)]) <= 0:
            raise ValueError("weights must be positive")

    @classmethod
    def regular(
        cls, count: int, per_rack: int = 2, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equal-weight shards 0 to `count` - 1, filling racks and regions in order."""
        per_region = per_rack * racks_per_region
        return cls(
            [
                Shard(f"region-{n // per_region}", f"rack-{n // per_rack}", n)
                for n in range(count)
            ]
        )

    def shard_of(self, key: ColumnOrName) -> Column:
        """Return the shard number for `key`.

        The result depends only on the key's string value and the tree. Null is a valid key.
        """
        key_hash = F.xxhash64(as_column(key).cast("string"))

        def score_child(child: Column) -> Column:
            child_hash = F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 12)
            score = -F.log((child_hash + 0.5) / 2.0**52) / child["weight"]
            return F.struct(score, child["node"].alias("node"))

        node = F.lit(0)
        for depth in range(len(_LEVELS)):
            children = F.from_json(
                F.lit(json.dumps(self._children(depth))), _CHILDREN_SCHEMA
            )
            node = F.array_min(F.transform(F.get(children, node), score_child))["node"]
        return node

    def _children(self, depth: int) -> list[list[dict]]:
        """List the children of each node at `depth`.

        A child's `node` is its index in the next level, or its shard number if it is a leaf.
        """
        children: dict[tuple, list[dict]] = {path: [] for path in self._weights(depth)}
        for index, (path, weight) in enumerate(self._weights(depth + 1).items()):
            node = path[-1] if len(path) == len(_LEVELS) else index
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "node": node}
            )
        return list(children.values())

    def _weights(self, depth: int) -> dict[tuple, float]:
        if depth == len(_LEVELS):
            return {(s.region, s.rack, s.number): s.weight for s in self.shards}
        sums: dict[tuple, float] = {}
        for path, weight in self._weights(depth + 1).items():
            sums[path[:-1]] = sums.get(path[:-1], 0) + weight
        return {path: self.pinned.get(path, weight) for path, weight in sums.items()}


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    cells: int = 4096,
    run_rows: int = 65_536,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and `tie_breakers`, so each shard is shuffled
    deterministically. Rows with equal or null keys share a shard but get distinct slots.

    No task sorts a whole shard or all rows of one key. Rows with equal hashes are split into runs
    of at most `run_rows`, and run offsets are computed in `cells` hash buckets per shard.
    """
    shard_col, hash_col, run_col, offset_col = (f"_{uuid4().hex}" for _ in range(4))
    run_keys = {
        shard_col: tree.shard_of(key),
        hash_col: F.xxhash64(key, *tie_breakers),
        run_col: F.expr(f"monotonically_increasing_id() DIV {run_rows}"),
    }
    # Materialize so that counting and numbering see the same runs even if a task is retried.
    keyed = materialize(df.withColumns(run_keys))
    runs = keyed.groupBy(*run_keys).count().toDF("shard", "draw", "run", "rows")
    row_number = F.row_number().over(
        Window.partitionBy(*run_keys).orderBy(key, *tie_breakers)
    )
    return (
        keyed.join(
            _compute_run_offsets(runs, cells).toDF(*run_keys, offset_col),
            list(run_keys),
            "left",
        )
        .withColumns(
            {"shard": F.col(shard_col), "slot": F.col(offset_col) + row_number - 1}
        )
        .drop(*run_keys, offset_col)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset with one file of consecutive slots per `shard=<n>/chunk=<m>`."""
    chunked = sharded.withColumn("chunk", F.expr(f"slot DIV {rows_per_file}"))
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.partitionBy("shard", "chunk").parquet(path)


def _compute_run_offsets(runs: DataFrame, cells: int) -> DataFrame:
    """Compute each run's first slot from prefix sums over cells per shard and runs per cell."""

    def rows_before(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - F.col("rows")

    runs = runs.withColumn("cell", F.pmod("draw", F.lit(cells)))
    cell_sizes = runs.groupBy("shard", "cell").agg(F.sum("rows").alias("rows"))
    cell_offsets = cell_sizes.select(
        "shard", "cell", rows_before(["shard"], ["cell"]).alias("start")
    )
    offset_in_cell = rows_before(["shard", "cell"], ["draw", "run"])
    return runs.join(cell_offsets, ["shard", "cell"]).select(
        "shard", "draw", "run", (F.col("start") + offset_in_cell).alias("first_slot")
    )
