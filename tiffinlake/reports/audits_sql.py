"""DuckDB reference SQL for the data quality checks on the cleaned tables."""

from tiffinlake.functions.cells_sql import strip
from tiffinlake.plans.tables_sql import (
    AGG_CUSTOMER_BEHAVIOR,
    APP_EVENTS,
    CHAT_EVENTS,
    DIM_RESTAURANTS,
    FACT_ORDER_GEO,
    FACT_ORDERS,
    MESSAGES,
)

ORDER_GEO_COVERAGE = f"""
SELECT platform, count(*) AS order_rows, count(restaurant_pincode) AS with_restaurant_pincode,
    count(customer_pincode) AS with_customer_pincode,
    count(delivery_address) AS with_delivery_address,
    count(delivery_distance) AS with_delivery_distance,
    count(DISTINCT customer_pincode) AS distinct_customer_pincodes
FROM ({FACT_ORDER_GEO}) GROUP BY 1
"""

WAREHOUSE_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS column_value,
        count(*) AS row_count, count(*) OVER () AS distinct_values
    FROM ({query}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, query, column in (
        ("fact_orders", FACT_ORDERS, "platform"),
        ("fact_orders", FACT_ORDERS, "order_status"),
        ("fact_funnel", APP_EVENTS, "action"),
        ("fact_funnel_wa", CHAT_EVENTS, "action"),
        ("fact_funnel_wa", CHAT_EVENTS, "restaurant_name"),
        ("fact_campaigns", MESSAGES, "campaign_name"),
        ("fact_campaigns", MESSAGES, "delivery_status"),
        ("agg_customer_behavior", AGG_CUSTOMER_BEHAVIOR, "customer_segment"),
    )
)

SHOP_REFERENCE_AUDIT = f"""
WITH known AS (SELECT shop_id FROM ({DIM_RESTAURANTS}))
SELECT table_name, shop_id, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
    {strip("shop_id")} IN (FROM known) AS matches_when_trimmed
FROM (
    SELECT 'fact_orders' AS table_name, shop_id, order_date AS day FROM ({FACT_ORDERS})
    UNION ALL SELECT 'fact_funnel', shop_id, event_date FROM ({APP_EVENTS})
    UNION ALL SELECT 'fact_funnel_wa', shop_id, event_date FROM ({CHAT_EVENTS})
)
WHERE shop_id IS NOT NULL AND shop_id NOT IN (FROM known) GROUP BY 1, 2
"""

FUNNEL_ORDER_RECONCILIATION = f"""
SELECT shop_id, activity_date, coalesce(tracked, 0) AS order_events,
    coalesce(tracked_once, 0) AS distinct_order_events, coalesce(booked, 0) AS booked_orders,
    distinct_order_events - booked_orders AS difference
FROM (
    SELECT {strip("shop_id")} AS shop_id, event_date AS activity_date, count(*) AS tracked,
        count(DISTINCT (timestamp, customer_contact)) AS tracked_once
    FROM ({APP_EVENTS}) WHERE action = 'ORDER' GROUP BY 1, 2
)
FULL JOIN (
    SELECT {strip("shop_id")} AS shop_id, order_date AS activity_date, count(*) AS booked
    FROM ({FACT_ORDERS}) WHERE platform = 'sw_app' GROUP BY 1, 2
) USING (shop_id, activity_date)
WHERE shop_id IS NOT NULL AND activity_date IS NOT NULL
"""
