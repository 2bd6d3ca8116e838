"""A hash-sharded token table, one row per shard, for vocabularies too large to broadcast.

Each block of texts batches its token lookups by shard, so Spark shuffles one row per block and
shard instead of one per word. A token is indexed by `code` in its block and by `slot` in its shard.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffinlake.llm.batches import to_list_array, lengths_to_offsets, positions_in_runs
from tiffinlake.storage.scratch import materialize

REQUESTS_TYPE = "array<struct<shard:int,first_code:int,tokens:array<string>>>"
PARTIAL_SUMS_SCHEMA = (
    "shard int, slots array<int>, singles array<float>, doubles array<double>"
)

# Approximate number of token lookups that one shard handles at a time.
_LOOKUPS_PER_SHARD = 1 << 19
_ROUTES_SCHEMA = "block long, shard int, codes array<int>, slots array<int>"
_LOOKUP_RESULT_SCHEMA = f"{_ROUTES_SCHEMA}, known array<int>, counts array<long>"


@dataclass(frozen=True)
class TokenShards:
    """A `table` of the `tokens` and `counts` in each of `size` shards.

    A shard's `emissions` array holds `states` values for each of its first `rare` tokens.
    """

    table: DataFrame
    size: int
    states: int

    @classmethod
    def of(
        cls, counts: DataFrame, is_rare: Column, total_count: int, states: int
    ) -> "TokenShards":
        """Shard `token` and `count` rows whose counts sum to `total_count`, without emissions."""
        num_shards = (
            total_count // _LOOKUPS_PER_SHARD
            + counts.sparkSession.sparkContext.defaultParallelism
        )
        shard = (
            (F.crc32(F.col("token").cast("binary")) % num_shards)
            .cast("int")
            .alias("shard")
        )
        entry = F.struct("token", "count")
        entries = F.concat(
            *(F.collect_list(F.when(cond, entry)) for cond in (is_rare, ~is_rare))
        )
        table = (
            counts.groupBy(shard)
            .agg(
                entries.alias("entries"), F.count_if(is_rare).cast("int").alias("rare")
            )
            .selectExpr(
                "shard", "rare", "entries.token AS tokens", "entries.count AS counts"
            )
        )
        return cls(materialize(table), num_shards, states)

    def by_token(self) -> DataFrame:
        """Return one row of `token` and `emissions` per rare token."""

        def build_entry(token: Column, slot: Column) -> Column:
            emissions = F.slice("emissions", slot * self.states + 1, self.states)
            return F.struct(token.alias("token"), emissions.alias("emissions"))

        return self.table.select(
            F.inline(F.transform(F.slice("tokens", 1, F.col("rare")), build_entry))
        )

    def routes(self, blocks: DataFrame) -> DataFrame:
        """Return the `codes` and `slots` of the rare tokens for each `block` and `shard`.

        `blocks` should hold the texts that the token counts were computed from.
        """
        table = self.table.select("shard", "rare", "tokens", "counts")
        matches = _process_shard_requests(
            table,
            blocks.select("block", F.inline("requests")),
            _lookup_tokens,
            _LOOKUP_RESULT_SCHEMA,
        )
        return matches.drop("known", "counts")

    def emissions_along(self, routes: DataFrame) -> DataFrame:
        """Add the tokens' single-precision `emissions` to each route."""
        states = self.states

        def handle_requests(shard: pa.Table, asked: pa.Table) -> pa.Table:
            return _with_emissions(shard, asked, states)

        table = self.table.select("shard", F.col("emissions").cast("array<float>"))
        return _process_shard_requests(
            table, routes, handle_requests, f"{_ROUTES_SCHEMA}, emissions array<float>"
        )

    def look_up(self, blocks: DataFrame) -> DataFrame:
        """Return routes for arbitrary text blocks, with `emissions` and `known` codes' `counts`."""
        states = self.states

        def handle_requests(shard: pa.Table, asked: pa.Table) -> pa.Table:
            return _with_emissions(shard, _lookup_tokens(shard, asked), states)

        (num_lookups,) = blocks.select(F.zeroifnull(F.sum("requested"))).first()
        num_salts = num_lookups // (self.size * _LOOKUPS_PER_SHARD) + 1
        requests = blocks.select("block", F.inline("requests"))
        return _process_shard_requests(
            self.table,
            requests,
            handle_requests,
            f"{_LOOKUP_RESULT_SCHEMA}, emissions array<double>",
            num_salts,
        )


def build_shard_requests(
    tokens: pa.Array, num_shards: int, first_code: int
) -> tuple[np.ndarray, pa.Array]:
    """Return a code for each of a block's distinct tokens, and the per-shard lookup requests."""
    encoded = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(zlib.crc32, encoded), np.int64) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    requested_shards, lengths = np.unique(shard_ids, return_counts=True)
    fields = {
        "shard": pa.array(requested_shards, pa.int32()),
        "first_code": pa.array(
            first_code + lengths_to_offsets(lengths)[:-1], pa.int32()
        ),
        "tokens": to_list_array(tokens.take(order), lengths),
    }
    return first_code + np.argsort(order), pa.StructArray.from_arrays(
        fields.values(), fields
    )


def sum_by_shard(partial_sums: DataFrame, states: int) -> DataFrame:
    """Aggregate each shard's partial sums into `sums` by slot and state, and `totals` by state.

    The input follows `PARTIAL_SUMS_SCHEMA`. A shard's values must be either all in `singles` or
    all in `doubles`.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((0, states))
        for batch in batches:
            slots = flatten_lists(batch["slots"])
            values = flatten_lists(
                batch["doubles" if batch["singles"].null_count else "singles"]
            )
            sums = np.pad(
                sums, [(0, slots.max(initial=len(sums) - 1) + 1 - len(sums)), (0, 0)]
            )
            for state in range(states):
                sums[:, state] += np.bincount(slots, values[state::states], len(sums))
        sum_columns = map(one_list, (sums.ravel(), sums.sum(axis=0)))
        yield pa.record_batch(
            [batch["shard"][:1], *sum_columns], ["shard", "sums", "totals"]
        )

    schema = "shard int, sums array<double>, totals array<double>"
    return partial_sums.groupBy("shard").applyInArrow(aggregate_shard, schema)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow array of numeric lists into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def one_list(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap `values` in a single-row list array."""
    return to_list_array(values, np.array([len(values)]))


def _process_shard_requests(
    table: DataFrame,
    requests: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    num_salts: int = 1,
) -> DataFrame:
    """Call `handler` with each shard's row and its requests, salted into `num_salts` groups."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not (len(shard) and len(asked)):
            return arrow_schema.empty_table()
        return handler(shard, asked).select(arrow_schema.names).cast(arrow_schema)

    replicated = table.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = requests.withColumn("lot", F.pmod(F.hash("block"), F.lit(num_salts)))
    cogrouped = replicated.groupBy("shard", "lot").cogroup(
        salted.groupBy("shard", "lot")
    )
    return cogrouped.applyInArrow(process_group, schema)


def _lookup_tokens(shard: pa.Table, asked: pa.Table) -> pa.Table:
    tokens = pc.list_flatten(shard["tokens"]).combine_chunks()
    slots = (
        pc.index_in(pc.list_flatten(asked["tokens"]), tokens).fill_null(-1).to_numpy()
    )
    lengths = pc.list_value_length(asked["tokens"]).to_numpy()
    request_idx = np.repeat(np.arange(len(asked)), lengths)
    codes = asked["first_code"].to_numpy()[request_idx] + positions_in_runs(lengths)
    is_known = slots >= 0
    is_rare = is_known & (slots < shard["rare"][0].as_py())

    def group_by_request(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return to_list_array(
            values[mask], np.bincount(request_idx[mask], minlength=len(asked))
        )

    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "codes": group_by_request(codes, is_rare),
            "slots": group_by_request(slots, is_rare),
            "known": group_by_request(codes, is_known),
            "counts": group_by_request(flatten_lists(shard["counts"])[slots], is_known),
        }
    )


def _with_emissions(shard: pa.Table, routes: pa.Table, states: int) -> pa.Table:
    emissions = (
        flatten_lists(shard["emissions"])
        .reshape(-1, states)
        .take(flatten_lists(routes["slots"]), axis=0)
    )
    lengths = pc.list_value_length(routes["slots"]).to_numpy()
    return routes.append_column(
        "emissions", to_list_array(emissions.ravel(), lengths * states)
    )
