"""Business rules for the three warehouse editions that dashboards were built against."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CAMPAIGN_WORKBOOKS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
    MAIN_FEEDS,
    MASTER_LIST,
    Feed,
)

# UTC offset of the business's local time zone.
LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)

APP_PLATFORM = "sw_app"
CHAT_FUNNEL_SOURCE = "whatsapp"
CANCELLED = "Cancelled"

# Maps order ID prefixes to platforms.
PLATFORM_PREFIXES = {"GFFW": "gf_whatsapp", "SWWA": "sw_whatsapp", "SWYO": APP_PLATFORM}
WIDE_PLATFORM_PREFIXES = {
    "GF": "gf_whatsapp",
    "SWWA": "sw_whatsapp",
    "SWYO": APP_PLATFORM,
}

# Maps lowercase spellings to canonical order statuses. Older editions accept fewer spellings.
STATUS_MAPPING = {
    "completed": "Completed",
    "accepted": "Accepted",
    "in-progress": "In-Progress",
    "in progress": "In-Progress",
    "cancelled": CANCELLED,
    "canceled": CANCELLED,
}
STRICT_STATUS_MAPPING = {status.lower(): status for status in STATUS_MAPPING.values()}

# Maps each funnel's valid actions to their stage numbers.
APP_STAGES = {"PDP": 1, "PLP": 2, "VIEW_CART": 3, "CHECKOUT": 4, "ORDER": 5}
CHAT_STAGES = {
    "VIEW_CATALOG": 1,
    "TOFU": 2,
    "VIEW_CART": 3,
    "CHECKOUT": 4,
    "ORDER": 5,
    "QUERY": 6,
}


@dataclass(frozen=True)
class Edition:
    """Source feeds and transformation rules for a warehouse load."""

    name: str
    feeds: tuple[Feed, ...]
    platform_prefixes: Mapping[str, str]
    status_spellings: Mapping[str, str]
    chat_stages: Mapping[str, int]
    flag_type: str = "int"
    scheduled_date_type: str = "string"
    rounds_average_order: bool = True
    keeps_raw_postcode: bool = False
    app_checkpoint: str = "app_funnel"
    chat_checkpoint: str = "wa_funnel"
    logs_rejected_events: bool = False
    omitted_tables: tuple[str, ...] = ()
    omitted_columns: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def campaign_feed(self) -> Feed:
        """The source feed for campaign messages."""
        return (
            CAMPAIGN_WORKBOOKS if CAMPAIGN_WORKBOOKS in self.feeds else CAMPAIGN_REPORTS
        )


STANDARD_EDITION = Edition(
    "standard", MAIN_FEEDS, PLATFORM_PREFIXES, STATUS_MAPPING, CHAT_STAGES
)

WORKBOOK_EDITION = replace(
    STANDARD_EDITION,
    name="workbook",
    feeds=(CAMPAIGN_WORKBOOKS, CHAT_ORDERS, APP_ORDERS, APP_FUNNEL, CHAT_FUNNEL),
    status_spellings=STRICT_STATUS_MAPPING,
    chat_stages={**CHAT_STAGES, "TOFU": 1},
    flag_type="boolean",
    scheduled_date_type="date",
    rounds_average_order=False,
    omitted_columns={
        "dim_restaurants": ("seller_name",),
        "agg_restaurant_daily": ("coupon_orders",),
        "agg_customer_behavior": ("cancellation_rate",),
    },
)

MASTER_LIST_EDITION = replace(
    STANDARD_EDITION,
    name="master-list",
    feeds=(MASTER_LIST, CHAT_ORDERS, APP_ORDERS, APP_FUNNEL),
    platform_prefixes=WIDE_PLATFORM_PREFIXES,
    status_spellings=STRICT_STATUS_MAPPING,
    flag_type="boolean",
    rounds_average_order=False,
    keeps_raw_postcode=True,
    app_checkpoint="funnel",
    logs_rejected_events=True,
    omitted_tables=(
        "fact_order_geo",
        "fact_funnel_wa",
        "fact_campaigns",
        "agg_campaign_performance",
    ),
    omitted_columns={"fact_funnel": ("funnel_source",)},
)

EDITIONS = {
    edition.name: edition
    for edition in (STANDARD_EDITION, WORKBOOK_EDITION, MASTER_LIST_EDITION)
}
