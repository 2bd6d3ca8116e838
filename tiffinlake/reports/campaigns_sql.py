"""DuckDB reference SQL for the campaign reports."""

from tiffinlake.functions.cells_sql import percent
from tiffinlake.plans.tables_sql import (
    AGG_CAMPAIGN_PERFORMANCE,
    CHAT_EVENTS,
    MESSAGES,
    reads_with_orders,
)

CAMPAIGN_CONVERSION_SAME_ID = f"""
SELECT campaign_id, readers, count(DISTINCT mobile_number) AS converted_any,
    count(DISTINCT mobile_number) FILTER (tagged_id = campaign_id OR tagged_id IS NULL)
        AS converted_same_or_untagged,
    count(DISTINCT mobile_number) FILTER (tagged_id = campaign_id) AS converted_same_id
FROM (
    SELECT campaign_id, count(DISTINCT mobile_number) FILTER (is_read = 1) AS readers
    FROM ({MESSAGES}) WHERE campaign_id IS NOT NULL GROUP BY 1
)
LEFT JOIN ({reads_with_orders()}) USING (campaign_id)
GROUP BY 1, 2
"""

CAMPAIGN_CONVERSION_LOCAL_TIME = f"""
SELECT stored.campaign_name, campaign_id, read_count, orders_after_24h,
    count(DISTINCT mobile_number) AS aligned_orders_after_24h,
    coalesce({percent("aligned_orders_after_24h", "read_count", 1)}, 0)
        AS aligned_conversion_rate_pct
FROM ({AGG_CAMPAIGN_PERFORMANCE}) stored
LEFT JOIN ({reads_with_orders("330 minutes")}) USING (campaign_id)
GROUP BY 1, 2, 3, 4
"""

CAMPAIGN_ORDER_GAPS = f"""
SELECT * EXCLUDE (tagged_id),
    date_diff('microsecond', read_at, ordered_at) / 1e6 / 3600 AS hours_gap
FROM ({reads_with_orders()})
"""

CAMPAIGN_LAST_TOUCH = f"""
SELECT row_seq AS event_seq, customer_contact, timestamp AS ordered_at, campaign_name,
    touch.campaign_id, read_at,
    count(DISTINCT touch.campaign_id) OVER (PARTITION BY row_seq) AS competing_campaigns
FROM ({CHAT_EVENTS}) LEFT JOIN ({reads_with_orders()}) touch ON touch.event_seq = row_seq
WHERE action = 'ORDER' AND customer_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY read_at DESC, report_seq) = 1
"""

CAMPAIGN_TO_BROWSE = f"""
SELECT campaign_name, sent.campaign_id, count(DISTINCT mobile_number) AS recipients,
    count(DISTINCT customer_contact) AS seen_in_funnel,
    count(DISTINCT customer_contact) FILTER (timestamp >= first_sent) AS browsed_after,
    count(DISTINCT customer_contact) FILTER (timestamp >= first_sent AND action = 'ORDER')
        AS ordered_after
FROM (
    SELECT campaign_name, campaign_id, mobile_number, min(sent_at) AS first_sent
    FROM ({MESSAGES}) GROUP BY 1, 2, 3
) sent
LEFT JOIN ({CHAT_EVENTS}) ON mobile_number = customer_contact
GROUP BY 1, 2
"""

CAMPAIGN_FUNNEL_BY_ID = f"""
SELECT campaign_name, campaign_id, action, action_order, count(*) AS event_count,
    count(DISTINCT customer_contact) AS customers,
    count(DISTINCT customer_contact) FILTER (list_contains(recipients, customer_contact))
        AS recipient_customers
FROM (
    SELECT campaign_name, campaign_id, list(DISTINCT mobile_number) AS recipients
    FROM ({MESSAGES}) GROUP BY 1, 2
)
JOIN ({CHAT_EVENTS}) USING (campaign_id)
GROUP BY 1, 2, 3, 4
"""
