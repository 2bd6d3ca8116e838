"""A run of the main load in which a corrected file replaces the rows of its earlier version."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION, Edition
from tiffinlake.functions.text import cell
from tiffinlake.operators.joins import semi_join, full_outer_join_versions
from tiffinlake.operators.rows import union_all
from tiffinlake.plans.deliveries import Delivery
from tiffinlake.plans.intake import IngestBatch
from tiffinlake.plans.run import FUNNEL_FEEDS, ORDER_FACTS, LoadRun
from tiffinlake.sources.feeds import APP_ORDERS, CHAT_ORDERS, Feed
from tiffinlake.sources.offers import Offer
from tiffinlake.star import tables
from tiffinlake.star.tables import Table, get_edition_tables
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.warehouse import Warehouse

_ORDER_IDS = {CHAT_ORDERS: "pos_order_id", APP_ORDERS: "order_id"}
_KEY_TYPES = {"order_id": "string", "row_seq": "bigint"}


@dataclass(frozen=True)
class CorrectingRun(LoadRun):
    """An incremental load equivalent to a full reload of the current files, except for `row_id`.

    An order is recomputed if one of its raw rows is added or removed, or if its shop's dimension
    row changes. An event or message is recomputed if its raw record is removed, and a chat event
    also if its shop changes. Only parts containing such rows are rewritten; all other new rows are
    appended.
    """

    intake: IngestBatch = field(kw_only=True)

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        offer: Offer,
        edition: Edition = STANDARD_EDITION,
        first_file_only: bool = False,
        cumulative_funnels: bool = False,
        inherited: DataFrame | None = None,
    ) -> "CorrectingRun | None":
        """Create a run for the input files, or return None if all are already in the ledger."""
        cumulative_feeds = list(FUNNEL_FEEDS.values()) if cumulative_funnels else []
        batch = IngestBatch(
            warehouse, offer, edition.feeds, cumulative_feeds, first_file_only
        )
        if batch.ledger.finished_runs and batch.is_empty():
            return None
        delivery = Delivery.of_intake(batch, edition.feeds)
        return cls(
            batch.ledger, delivery, edition, cumulative_funnels, inherited, intake=batch
        )

    def store_dimensions_and_facts(
        self, facts: Collection[Table] = tables.FACTS
    ) -> None:
        """Write dimensions only after all facts, so a retry detects the same changed shops."""
        restaurants = materialize(self._dimension(tables.DIM_RESTAURANTS))
        changed_shops = self._changed_shops(restaurants)
        groups = self._correctable()
        keys_per_group = self._together(
            partial(self._stale_keys, *group, changed_shops) for group in groups
        )

        stale_keys, feed_readers = {}, {}
        for (group_facts, feeds, _), keys in zip(groups, keys_per_group):
            if keys is not None:
                stale_keys |= dict.fromkeys(group_facts, keys)
                feed_readers |= {
                    feed: partial(self._new_and_stale_rows, feed, keys)
                    for feed in feeds
                }
        raw_by_feed = {
            **self.delivery.new_rows,
            **dict(zip(feed_readers, self._together(feed_readers.values()))),
        }

        def write_fact(fact: Table, df: DataFrame) -> None:
            table = fact.by_week(self._warehouse)
            if fact in stale_keys:
                table.replace_keys(
                    df, stale_keys[fact], self.ledger.run, supersede=True
                )
            else:
                table.append(df, self.ledger.run)

        self._build_facts(facts, raw_by_feed, restaurants, write_fact)
        if set(facts) == set(tables.FACTS):
            self._together(
                [
                    partial(self._store_dimension, tables.DIM_RESTAURANTS, restaurants),
                    partial(self._store_dimension, tables.DIM_CUSTOMERS),
                ]
            )

    def save_progress(self) -> None:
        """Save the funnel checkpoints, then commit the raw records and the ledger."""
        self._save_checkpoints()
        self.intake.commit()

    def _can_extend(self, dimension: Table) -> bool:
        is_retry = self.ledger.run in self._warehouse.basis(dimension.name)
        return (
            super()._can_extend(dimension)
            and not is_retry
            and not self.intake.changed_runs
        )

    def _correctable(self) -> list[tuple[list[Table], Sequence[Feed], str]]:
        """Return groups of stored fact tables, each with its source feeds and shared key."""
        groups = [(ORDER_FACTS, list(_ORDER_IDS), "order_id")]
        groups.append(
            ([tables.FACT_CAMPAIGNS], [self.edition.campaign_feed], "row_seq")
        )
        if not self.cumulative_funnels:
            groups += (
                ([fact], [feed], "row_seq") for fact, feed in FUNNEL_FEEDS.items()
            )
        return [
            (get_edition_tables(self.edition, facts), feeds, key)
            for facts, feeds, key in groups
            if any(
                self._warehouse.parts(fact.name)
                for fact in get_edition_tables(self.edition, facts)
            )
        ]

    def _new_and_stale_rows(self, feed: Feed, keys: DataFrame) -> DataFrame:
        """Return the feed's new rows plus its previously ingested rows that match `keys`.

        Matches are materialized so the history is scanned once, however often the facts read them.
        """
        stale_rows = semi_join(
            _with_record_key(self.intake.kept(feed), feed), keys.toDF("_key"), ["_key"]
        )
        return self.delivery.new_rows[feed].unionByName(
            materialize(stale_rows.drop("_key"))
        )

    def _changed_shops(self, restaurants: DataFrame) -> DataFrame:
        current = restaurants.drop(*tables.METADATA_COLUMNS)
        previous = self._warehouse.read(tables.DIM_RESTAURANTS.name, current.schema)
        changed = full_outer_join_versions(previous, current, ["shop_id"]).where(
            ~F.equal_null("old", "new")
        )
        return materialize(changed.select("shop_id"))

    def _stale_keys(
        self,
        facts: Sequence[Table],
        feeds: Sequence[Feed],
        key: str,
        changed_shops: DataFrame,
    ) -> DataFrame | None:
        """Return potentially stale keys, including those from an interrupted attempt, or None."""
        key_ddl = f"{key} {_KEY_TYPES[key]}"
        key_dfs = [
            _with_record_key(self.intake.withdrawn(feed), feed).select("_key")
            for feed in feeds
        ]
        key_dfs += (self._appended(fact, key_ddl) for fact in facts)
        if facts[0] is tables.FACT_ORDERS:
            key_dfs.append(self._repeated_orders())
        if facts[0] in (tables.FACT_ORDERS, tables.FACT_CHAT_EVENTS):
            stored_rows = self._warehouse.read(
                facts[0].name, f"{key_ddl}, shop_id string"
            )
            key_dfs.append(
                semi_join(stored_rows, changed_shops, ["shop_id"]).select(key)
            )
        keys = materialize(union_all(df.toDF(key) for df in key_dfs).distinct())
        return None if keys.isEmpty() else keys


def _with_record_key(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `_key`: the order ID for order feeds, or `row_seq` for all other feeds."""
    key = cell(_ORDER_IDS[feed]) if feed in _ORDER_IDS else F.col("row_seq")
    return raw_df.withColumn("_key", key)
