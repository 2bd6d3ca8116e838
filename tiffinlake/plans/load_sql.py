"""DuckDB reference queries for the main load's run summary and run report."""

from tiffinlake.plans import tables_sql as tables
from tiffinlake.reports.audits_sql import WAREHOUSE_VALUE_COUNTS
from tiffinlake.sources.feeds import MAIN_FEEDS


def summary(
    orders: str, items: str, restaurants: str, with_chat_tables: bool = True
) -> str:
    """Build the run summary query from the SQL for the tables that differ between loads."""
    chat_tables_sql = f"""
    UNION ALL SELECT 'fact_order_geo', 'all', 'append', count(*), NULL FROM stored
    UNION ALL SELECT 'fact_funnel_wa', 'all', 'append', count(*), coalesce(sum(action_order), 0)
        FROM ({tables.CHAT_EVENTS})
    UNION ALL SELECT 'fact_campaigns', 'all', 'append', count(*), count(read_at)
        FROM ({tables.MESSAGES})
    UNION ALL SELECT 'agg_campaign_performance', 'all', 'replace', count(*),
        coalesce(sum(orders_after_24h), 0) FROM ({tables.AGG_CAMPAIGN_PERFORMANCE})
    """
    return f"""
    WITH stored AS MATERIALIZED ({orders}), app_events AS MATERIALIZED ({tables.APP_EVENTS})
    SELECT * REPLACE (control_total::BIGINT AS control_total) FROM (
        SELECT 'fact_orders' AS table_name, wanted AS platform, 'append' AS write_mode,
            count(stored.platform) AS row_count,
            coalesce(sum(is_cancelled::INT), 0) AS control_total
        FROM (SELECT unnest(['all', 'gf_whatsapp', 'sw_whatsapp', 'sw_app']) AS wanted)
        LEFT JOIN stored ON wanted IN ('all', stored.platform) GROUP BY wanted
        UNION ALL SELECT 'dim_restaurants', 'all', 'replace', count(*), NULL FROM ({restaurants})
        UNION ALL SELECT 'dim_customers', 'all', 'replace', count(*), NULL
            FROM ({tables.DIM_CUSTOMERS})
        UNION ALL SELECT 'fact_order_items', 'all', 'append', count(*), NULL FROM ({items})
        UNION ALL SELECT 'fact_funnel', 'all', 'append', count(*), coalesce(sum(action_order), 0)
            FROM app_events
        UNION ALL SELECT 'agg_platform_daily', 'all', 'replace',
            count(DISTINCT (platform, order_date)), count(order_id) FROM stored
        UNION ALL SELECT 'agg_restaurant_daily', 'all', 'replace',
            count(DISTINCT (restaurant_name, shop_id, platform, order_date)), count(order_id)
            FROM stored
        UNION ALL SELECT 'agg_customer_behavior', 'all', 'replace',
            count(DISTINCT customer_contact), count(order_id)
            FROM stored WHERE customer_contact IS NOT NULL
        UNION ALL SELECT 'agg_funnel_conversion', 'all', 'replace',
            count(DISTINCT (shop_id, event_date)), count(*) FILTER (action = 'ORDER')
            FROM app_events WHERE shop_id IS NOT NULL
        {chat_tables_sql if with_chat_tables else ""}
    )
    """


WAREHOUSE_LOAD = summary(
    tables.FACT_ORDERS, tables.FACT_ORDER_ITEMS, tables.DIM_RESTAURANTS
)

WAREHOUSE_LOAD_LOOKUP = summary(
    tables.FACT_ORDERS_LOOKUP,
    tables.FACT_ORDER_ITEMS,
    tables.DIM_RESTAURANTS_LOOKUP,
    with_chat_tables=False,
)

_INPUT_ROWS = " UNION ALL ".join(
    f"SELECT '{feed.name}', 'rows', NULL, NULL, count(*) FROM {feed.name}"
    for feed in MAIN_FEEDS
)

WAREHOUSE_RUN_REPORT = f"""
SELECT table_name, 'rows' AS figure, NULL::VARCHAR AS subject, NULL::VARCHAR AS campaign_id,
    row_count::DOUBLE AS amount
FROM ({WAREHOUSE_LOAD}) WHERE platform = 'all'
UNION ALL {_INPUT_ROWS}
UNION ALL SELECT 'campaign_reports', 'files', NULL, NULL, count(DISTINCT source_file)
FROM campaign_reports
UNION ALL SELECT table_name, column_name, column_value, NULL, row_count
FROM ({WAREHOUSE_VALUE_COUNTS})
UNION ALL SELECT 'fact_order_geo', 'with_' || name, NULL, NULL, value FROM (
    SELECT count(COLUMNS('_pincode|_address')) FROM ({tables.FACT_ORDER_GEO})
) UNPIVOT (value FOR name IN (*))
UNION ALL SELECT 'fact_funnel_wa', name, NULL, NULL, value FROM (
    SELECT count(DISTINCT customer_contact) AS unique_customers,
        count(DISTINCT restaurant_name) AS unique_restaurants
    FROM ({tables.CHAT_EVENTS})
) UNPIVOT (value FOR name IN (*))
UNION ALL SELECT 'agg_campaign_performance', name, campaign_name, campaign_id, value FROM (
    SELECT campaign_name, campaign_id, COLUMNS('_recipients|_count|_24h|conversion')::DOUBLE
    FROM ({tables.AGG_CAMPAIGN_PERFORMANCE})
) UNPIVOT (value FOR name IN (* EXCLUDE (campaign_name, campaign_id)))
"""
