"""DuckDB reference SQL for the data cleaning audits."""

from tiffinlake.functions.cells_sql import (
    select_cleaned_cells,
    log_time,
    number,
    time,
    utc_time,
)
from tiffinlake.plans.tables_sql import APP_ORDERS, CHAT_LINES, MESSAGES, status

UNPARSED_CELL_SHAPES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name,
        regexp_replace({column}, '[0-9]', '9', 'g') AS shape, count(*) AS row_count
    FROM {select_cleaned_cells(feed)} WHERE {column} IS NOT NULL AND {parse(column)} IS NULL GROUP BY shape
    """
    for feed, parse, columns in (
        ("chat_order_lines", time, ["created"]),
        (
            "chat_order_lines",
            number,
            ["total_order_value", "discount", "delivery_distance"],
        ),
        ("app_orders", time, ["created"]),
        (
            "app_orders",
            number,
            ["amount_paid_by_customer", "coupon_value", "delivery_distance"],
        ),
        ("app_funnel", log_time, ["event_time"]),
        ("wa_funnel", utc_time, ["event_time"]),
        (
            "campaign_reports",
            time,
            ["scheduled_date", "sent_time", "delivered_time", "read_time"],
        ),
    )
    for column in columns
)

ORDER_STATUS_SPELLINGS = f"""
SELECT feed, raw_status, {status("raw_status")} AS order_status,
    {status("raw_status", lenient=False)} AS older_edition_status, count(*) AS row_count
FROM (
    SELECT 'chat_order_lines' AS feed, ondc_status AS raw_status FROM {CHAT_LINES}
    UNION ALL SELECT 'app_orders', order_status FROM {APP_ORDERS}
)
GROUP BY feed, raw_status
"""

CAMPAIGN_SCHEDULE_REPAIRS = f"""
SELECT campaign_name, count(*) AS messages, count(*) - count(scheduled_date) AS missing_dates,
    count(*) FILTER (year(planned) < 2020 AND is_sent = 1) AS repaired_dates,
    count(*) FILTER (year(planned) < 2020 AND is_sent = 0) AS unrepaired_dates
FROM ({MESSAGES})
JOIN (SELECT row_seq, {time("scheduled_date")} AS planned FROM campaign_reports) USING (row_seq)
GROUP BY 1
"""
