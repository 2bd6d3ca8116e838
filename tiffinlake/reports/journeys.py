"""Customer journey reports: sessions, abandoned carts, chat messages and order conversion."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import CHAT_STAGES
from tiffinlake.functions.text import null_if_empty, normalize_whitespace
from tiffinlake.functions.times import seconds_between
from tiffinlake.operators.intervals import FollowUp
from tiffinlake.operators.joins import lookup, inner_lookup
from tiffinlake.operators.markov import reach_probabilities
from tiffinlake.operators.rows import drop_null_rows, union_all
from tiffinlake.operators.sessions import sessions
from tiffinlake.operators.transitions import transitions
from tiffinlake.star.views import union_funnel_events, open_star_schema
from tiffinlake.storage.scratch import materialize

# Inactivity timeout: a longer gap between two events ends the session.
VISIT_GAP = timedelta(minutes=30)

_CUSTOMER_AT_SHOP = ("customer_contact", "shop_id")
_CART_TO_ORDER = FollowUp(
    _CUSTOMER_AT_SHOP, "last_seen_at", "ordered_at", timedelta(hours=24)
)
_MESSAGE_TO_ORDER = FollowUp(
    ("customer_contact",), "timestamp", "ordered_at", timedelta(hours=1)
)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's app events and report the deepest funnel stage per session."""
    events = drop_null_rows(
        open_star_schema(spark, data_dir).app_events, "customer_contact"
    )
    event_measures = events.select(
        "customer_contact",
        "timestamp",
        F.lit(1).alias("event_count"),
        F.col("shop_id").alias("shops"),
        F.col("action_order").alias("deepest_stage"),
        (F.col("action") == "ORDER").cast("int").alias("order_events"),
    )
    aggregations = {"event_count": F.sum, "deepest_stage": F.max, "order_events": F.sum}
    customer_sessions = sessions(
        event_measures,
        ["customer_contact"],
        "timestamp",
        VISIT_GAP,
        aggregations,
        "shops",
    )
    return customer_sessions.select(
        "customer_contact", "session_start", "session_end", *event_measures.columns[2:]
    )


def ordered_funnel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journeys that reach cart, checkout and order in sequence, per channel and shop.

    A journey is one customer's events at one shop on one day, starting at the first cart view.
    """
    stages = {"cart_at": "VIEW_CART", "checkout_at": "CHECKOUT", "order_at": "ORDER"}
    journey_keys = [*_CUSTOMER_AT_SHOP, "funnel_source", "event_date"]
    events = _filter_identified_events(
        union_funnel_events(open_star_schema(spark, data_dir)), *stages.values()
    )
    stage_events = materialize(events.select(*journey_keys, "action", "timestamp"))

    def get_first_stage_times(stage: str, candidates: DataFrame) -> DataFrame:
        matching_events = candidates.where(F.col("action") == stages[stage])
        return matching_events.groupBy(*journey_keys).agg(
            F.min("timestamp").alias(stage)
        )

    # Each stage is a grouped minimum, so no task collects all events of a skewed customer key.
    journeys = get_first_stage_times("cart_at", stage_events)
    for previous_stage, stage in pairwise(stages):
        journeys = materialize(journeys)
        in_sequence = F.col("timestamp") >= F.col(previous_stage)
        subsequent_events = inner_lookup(stage_events, journeys, journey_keys).where(
            in_sequence
        )
        journeys = lookup(
            journeys, get_first_stage_times(stage, subsequent_events), journey_keys
        )
    return journeys.groupBy("funnel_source", "shop_id").agg(
        F.count("*").alias("cart_journeys"),
        F.count("checkout_at").alias("checkout_journeys"),
        F.count("order_at").alias("order_journeys"),
        F.avg(seconds_between("cart_at", "order_at")).alias("avg_seconds_to_order"),
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts with no order within 24 hours, as an audience for follow-up campaigns.

    Carts from the last 24 hours of a channel's data are still open and are excluded.
    """
    star = open_star_schema(spark, data_dir)
    return union_all(
        _find_abandoned_carts(events) for events in (star.app_events, star.chat_events)
    )


def wa_message_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each normalized chat message and how often an order follows it within an hour."""
    events = open_star_schema(spark, data_dir).chat_events
    normalized_messages = events.dropna(subset="wa_message").select(
        "action",
        null_if_empty(F.lower(normalize_whitespace("wa_message"))).alias(
            "message_text"
        ),
        "customer_contact",
        "timestamp",
    )
    orders = drop_null_rows(
        events.where(F.col("action") == "ORDER"), "customer_contact"
    )
    messages = _MESSAGE_TO_ORDER.mark_followed(
        drop_null_rows(normalized_messages, "message_text"),
        orders.withColumnRenamed("timestamp", "ordered_at"),
        "ordered",
        strictly_later=True,
    )
    return messages.groupBy("action", "message_text").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("customer_contact").alias("customers"),
        F.count_if("ordered").alias("followed_by_order"),
    )


def funnel_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a session's order probability per shop and chat action, accounting for cycles."""
    events = _filter_identified_events(
        open_star_schema(spark, data_dir).chat_events, *CHAT_STAGES
    )
    action_transitions = transitions(
        events, _CUSTOMER_AT_SHOP, "timestamp", "row_seq", "action", VISIT_GAP
    )
    probabilities = reach_probabilities(
        action_transitions, "shop_id", "action", list(CHAT_STAGES), goal="ORDER"
    )
    return probabilities.withColumnRenamed("probability", "order_probability")


def _filter_identified_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return the events matching `actions` that have both a shop id and a phone number."""
    shop_events = events.where(F.col("action").isin(*actions)).dropna(subset="shop_id")
    return drop_null_rows(shop_events, "customer_contact")


def _find_abandoned_carts(events: DataFrame) -> DataFrame:
    carts = (
        _filter_identified_events(events, "VIEW_CART", "CHECKOUT")
        .groupBy("funnel_source", *_CUSTOMER_AT_SHOP, "event_date")
        .agg(
            F.max("timestamp").alias("last_seen_at"),
            F.bool_or(F.col("action") == "CHECKOUT").alias("reached_checkout"),
        )
    )
    orders = _filter_identified_events(events, "ORDER").withColumnRenamed(
        "timestamp", "ordered_at"
    )
    max_event_time = events.select(F.max("timestamp")).scalar()
    is_window_closed = F.col("last_seen_at") + _CART_TO_ORDER.span <= max_event_time
    flagged_carts = _CART_TO_ORDER.mark_followed(carts, orders, "ordered")
    return flagged_carts.where(is_window_closed & ~F.col("ordered")).drop("ordered")
