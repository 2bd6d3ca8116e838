"""Incremental funnel loads that resume from a checkpoint, mostly from cumulative exports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import MASTER_LIST_EDITION, STANDARD_EDITION
from tiffinlake.operators.rows import union_all
from tiffinlake.session import run_concurrently
from tiffinlake.sources.exports import open_exports
from tiffinlake.star.events import clean_app_events, assign_row_ids
from tiffinlake.star.tables import FACT_APP_EVENTS, FACT_CHAT_EVENTS, Table
from tiffinlake.star.views import RawStarSchema
from tiffinlake.storage.checkpoints import (
    checkpoint_of,
    inherited_checkpoints,
    read_checkpoints,
    save_checkpoints,
)
from tiffinlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes the first `row_id` and a checkpoint; returns the cleaned events above the checkpoint.
RowNumberer = Callable[[int, int], DataFrame]


def append_after_checkpoint(
    warehouse: Warehouse,
    fact: Table,
    number_rows: RowNumberer,
    checkpoint_name: str,
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Append and return the cleaned events with a `row_id` above the checkpoint, and advance it.

    The output partition is named after the starting checkpoint. If a run fails before advancing
    the checkpoint, the next run overwrites its output instead of duplicating it.
    """
    last_row_id = read_checkpoints(warehouse, [checkpoint_name], inherited)[
        checkpoint_name
    ]
    stored = fact.store(
        warehouse,
        number_rows(0, last_row_id),
        part=f"{checkpoint_name}-from-{last_row_id + 1}",
    )
    save_checkpoints(warehouse, checkpoint_of(checkpoint_name, stored))
    return stored.drop("row_seq")


def app_funnel_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append and return the app events after the saved checkpoint."""
    return append_after_checkpoint(
        Warehouse(spark, warehouse_dir),
        FACT_APP_EVENTS,
        RawStarSchema(open_exports(spark, data_dir)).numbered_app_events,
        STANDARD_EDITION.app_checkpoint,
        inherited_checkpoints(spark, data_dir),
    )


def wa_funnel_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append and return the chat events after the chat checkpoint, with restaurant names."""
    appended = append_after_checkpoint(
        Warehouse(spark, warehouse_dir),
        FACT_CHAT_EVENTS,
        RawStarSchema(open_exports(spark, data_dir)).numbered_chat_events,
        STANDARD_EDITION.chat_checkpoint,
        inherited_checkpoints(spark, data_dir),
    )
    distinct_counts = appended.agg(
        F.count_distinct("customer_contact"), F.count_distinct("restaurant_name")
    )
    log.info(
        "the new chat events come from %d customers at %d restaurants",
        *distinct_counts.first(),
    )
    return appended


def funnel_checkpoint_advance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each funnel incrementally and report its old and new checkpoints and row counts.

    The master-list edition's checkpoint uses a separate warehouse in the `master_list` directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = RawStarSchema(open_exports(spark, data_dir))
    inherited = inherited_checkpoints(spark, data_dir)
    app_args = FACT_APP_EVENTS, star.numbered_app_events, star.app_events.count()
    chat_args = FACT_CHAT_EVENTS, star.numbered_chat_events, star.chat_events.count()

    def load_from_checkpoint(
        name: str,
        target: Warehouse,
        fact: Table,
        number_rows: RowNumberer,
        clean_row_count: int,
    ) -> DataFrame:
        previous_row_id = F.lit(read_checkpoints(target, [name], inherited)[name]).cast(
            "bigint"
        )
        return append_after_checkpoint(
            target, fact, number_rows, name, inherited
        ).select(
            F.lit(name).alias("checkpoint_name"),
            previous_row_id.alias("previous_row_id"),
            F.lit(clean_row_count).cast("bigint").alias("clean_rows"),
            F.count("*").alias("new_rows"),
            F.count_distinct("customer_contact").alias("new_row_customers"),
            F.coalesce(F.max("row_id"), previous_row_id).alias("saved_row_id"),
        )

    master_list_warehouse = Warehouse(spark, f"{warehouse.root}/master_list")
    loads = [
        partial(
            load_from_checkpoint, STANDARD_EDITION.app_checkpoint, warehouse, *app_args
        ),
        partial(
            load_from_checkpoint,
            STANDARD_EDITION.chat_checkpoint,
            warehouse,
            *chat_args,
        ),
        partial(
            load_from_checkpoint,
            MASTER_LIST_EDITION.app_checkpoint,
            master_list_warehouse,
            *app_args,
        ),
    ]
    return union_all(run_concurrently(spark, loads))


def append_new_app_events(
    warehouse: Warehouse, raw_events: DataFrame, run: int
) -> None:
    """Append a delivery of only new app events, keeping extra columns and continuing `row_id`."""
    checkpoint_name = STANDARD_EDITION.app_checkpoint
    partition = f"delivery-{run}"
    last_row_id = read_checkpoints(
        warehouse, [checkpoint_name], unfinished_run=partition
    )[checkpoint_name]
    events = assign_row_ids(
        clean_app_events(raw_events), start=last_row_id + 1
    ).withColumn("load_run", F.lit(run))
    stored = FACT_APP_EVENTS.store(warehouse, events, partition)
    save_checkpoints(warehouse, checkpoint_of(checkpoint_name, stored), partition)
