"""Raw feed definitions: file name patterns and required columns.

All source columns are strings. Schema inference would need an extra pass over the data and would
parse phone numbers as floats.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Row-level lineage. `row_seq` is a unique sequence number in file order that defines every "first"
# and "last"; physical row order is not significant.
LINEAGE_COLUMNS = {
    "row_seq": "bigint",
    "source_file": "string",
    "arrived_at": "timestamp_ntz",
}


class MissingFeedError(LookupError):
    """Raised when a required feed has no data."""


class MissingColumnsError(ValueError):
    """Raised when a feed is missing some of its declared columns."""


@dataclass(frozen=True)
class Feed:
    """Definition of an export feed. `headers` maps each source file header to a column name."""

    name: str
    file_pattern: str
    headers: Mapping[str, str] = field(compare=False, repr=False)
    required: bool = False
    keeps_extra_cells: bool = False

    @property
    def cells(self) -> list[str]:
        """The source column names."""
        return list(self.headers.values())

    @property
    def columns(self) -> list[str]:
        """The lineage column names, followed by the source column names."""
        return [*LINEAGE_COLUMNS, *self.cells]

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {LINEAGE_COLUMNS.get(name, 'string')}" for name in self.columns
        )

    @property
    def is_workbook(self) -> bool:
        """Whether the files are XLSX rather than CSV."""
        return self.file_pattern.endswith(".xlsx")


# File patterns and headers match the source systems exactly, including misspellings.
CHAT_ORDERS = Feed(
    "chat_order_lines",
    "data*.csv",
    {
        "Pos_Order_ID": "pos_order_id",
        "Created": "created",
        "Total_Order_Value": "total_order_value",
        "ONDC_Status": "ondc_status",
        "customer_name": "customer_name",
        "customer_contact": "customer_contact",
        "delivery_type": "delivery_type",
        "discount": "discount",
        "delivery_distance": "delivery_distance",
        "Buyer_NP_Name": "buyer_np_name",
        "Logistic_Provider_Name": "logistic_provider_name",
        "Logistic_Provider_Price": "logistic_provider_price",
        "GF_Price": "gf_price",
        "Cancelled_By": "cancelled_by",
        "Cancellation_Remark": "cancellation_remark",
        "onboarded_date": "onboarded_date",
        "Provider_ID": "provider_id",
        "Seller_Name": "seller_name",
        "Seller_City": "seller_city",
        "Seller_Pincode": "seller_pincode",
        "Delivery_Pincode": "delivery_pincode",
        "Item_Name": "item_name",
    },
    required=True,
)

APP_ORDERS = Feed(
    "app_orders",
    "response*.csv",
    {
        "Order ID": "order_id",
        "Created": "created",
        "Amount Paid by Customer": "amount_paid_by_customer",
        "Order Status": "order_status",
        "Customer Name": "customer_name",
        "Customer Contact": "customer_contact",
        "Delivery Type": "delivery_type",
        "Shop ID": "shop_id",
        "Restaurant Name": "restaurant_name",
        "Coupon Value": "coupon_value",
        "Delivery Distance": "delivery_distance",
        "Total Packing Charge": "total_packing_charge",
        "Total Delivery Charge": "total_delivery_charge",
        "Total Convinience Charge": "total_convinience_charge",
        "Total Menu Discount": "total_menu_discount",
        "Total Cart Discount": "total_cart_discount",
        "Total Tax": "total_tax",
        "Delivery Pincode": "delivery_pincode",
        "Item Names": "item_names",
    },
)

APP_FUNNEL = Feed(
    "app_funnel",
    "funnelanalysis*.csv",
    {
        "Action": "event_action",
        "Timestamp": "event_time",
        "Customer Number": "customer_number",
        "Shop ID": "shop_id",
    },
    keeps_extra_cells=True,
)

CHAT_FUNNEL = Feed(
    "wa_funnel",
    "datewise_funnelanalysis_wa*.csv",
    {
        "timestamp": "event_time",
        "action": "event_action",
        "campaign_id": "campaign_id",
        "customer_code": "customer_code",
        "customer_name": "customer_name",
        "customer_number": "customer_number",
        "misc": "misc",
        "shop_id": "shop_id",
        "shop_name": "shop_name",
        "status": "event_status",
    },
)

CAMPAIGN_REPORTS = Feed(
    "campaign_reports",
    "*_report.csv",
    {
        "Campaign Id": "campaign_id",
        "Mobile Number": "mobile_number",
        "Scheduled Date": "scheduled_date",
        "Scheduled Time": "scheduled_time",
        "Sent": "sent_time",
        "Delivered": "delivered_time",
        "Read": "read_time",
        "1st Pitch Response": "pitch_response",
    },
)

CAMPAIGN_WORKBOOKS = Feed("campaign_workbooks", "cmp_*.xlsx", CAMPAIGN_REPORTS.headers)

MASTER_LIST = Feed(
    "restaurant_lookup",
    "restaurant_lookup.csv",
    {"Shop ID": "shop_id", "Restaurant Name": "restaurant_name"},
    required=True,
)

# Files are routed to the first matching feed, so `data_march_report.csv` is a campaign report.
MAIN_FEEDS = (CAMPAIGN_REPORTS, CHAT_ORDERS, APP_ORDERS, APP_FUNNEL, CHAT_FUNNEL)
