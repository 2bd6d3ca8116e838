"""DuckDB reference SQL for the table state after each replay, using the default cutoff."""

from tiffinlake.plans import tables_sql as tables
from tiffinlake.plans.load_sql import summary


def _restrict_to_run(load_run: int, query: str, cutoff: str = "2026-02-01") -> str:
    """Restrict the query's inputs to run 1 (before the cutoff) or run 2 (at or after it)."""
    arrival_filter = f"arrived_at {'<' if load_run == 1 else '>='} TIMESTAMP '{cutoff}'"
    feeds = ("chat_order_lines", "app_orders", "app_funnel")
    feed_ctes = ", ".join(
        f"{feed} AS (FROM {feed} WHERE {arrival_filter})" for feed in feeds
    )
    return f"(WITH {feed_ctes} SELECT *, {load_run} AS load_run FROM ({query}))"


def _append_new_orders_sql(first: str, second: str, cutoff: str = "2026-02-01") -> str:
    return f"""
    SELECT * FROM {_restrict_to_run(1, first, cutoff)}
    UNION ALL
    SELECT later.* FROM {_restrict_to_run(2, second, cutoff)} later
    ANTI JOIN {_restrict_to_run(1, tables.FACT_ORDERS, cutoff)} earlier
        ON later.order_id IS NOT DISTINCT FROM earlier.order_id
    """


def two_run_summary_sql(cutoff: str) -> str:
    """Return SQL for the run summary after two incremental loads split at the arrival cutoff."""
    second_run_orders_sql = tables.order_fact("FROM all_restaurants")
    return summary(
        f"""WITH all_restaurants AS ({tables.DIM_RESTAURANTS})
        {_append_new_orders_sql(tables.FACT_ORDERS, second_run_orders_sql, cutoff)}""",
        _append_new_orders_sql(
            tables.FACT_ORDER_ITEMS, tables.FACT_ORDER_ITEMS, cutoff
        ),
        tables.DIM_RESTAURANTS,
    )


_STORED_ORDERS = _append_new_orders_sql(tables.FACT_ORDERS, tables.FACT_ORDERS)

WAREHOUSE_LOAD_RESTART = two_run_summary_sql("2026-02-01")

FUNNEL_FACT_COMPACTION = f"""
SELECT date_trunc('week', event_date)::DATE AS week_start, count(*) AS row_count,
    count(DISTINCT date_trunc('week', arrived_at)) AS merged_deliveries,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    sum(action_order)::BIGINT AS control_total
FROM (SELECT *, row_number() OVER (ORDER BY row_seq) - 1 AS row_id FROM ({tables.APP_EVENTS}))
JOIN (SELECT row_seq, arrived_at FROM app_funnel) USING (row_seq) GROUP BY 1
"""

ORDERS_APPEND_NEW_ONLY = f"""
SELECT order_id, load_run, created_at, order_value, order_status, customer_contact, shop_id,
    channel, platform
FROM ({_STORED_ORDERS})
"""

PLATFORM_DAILY_LATE_REFRESH = f"""
SELECT platform, order_date, {tables.SALES_FIGURES},
    CASE WHEN max(load_run) = 1 THEN 'kept' WHEN min(load_run) = 2 THEN 'new'
        ELSE 'refreshed' END AS refresh_result
FROM ({_STORED_ORDERS}) GROUP BY 1, 2
"""

ORDER_STATUS_UPSERT = f"""
SELECT order_id, {tables.platform("order_id")} AS platform,
    first(status ORDER BY row_seq) AS first_status, last(status ORDER BY row_seq) AS current_status,
    last(source_file ORDER BY row_seq) AS current_file,
    (first_status <> current_status)::INT AS status_changed
FROM (
    FROM (
        SELECT 0 AS feed, row_seq, source_file, pos_order_id AS order_id,
            {tables.status("ondc_status")} AS status
        FROM {tables.CHAT_LINES}
        UNION ALL
        SELECT 1, row_seq, source_file, order_id, {tables.status("order_status")}
        FROM {tables.APP_ORDERS}
    )
    WHERE order_id IS NOT NULL QUALIFY feed = min(feed) OVER (PARTITION BY order_id)
)
GROUP BY order_id
"""

DIM_CUSTOMERS_UPSERT = f"""
SELECT customer_contact, if(b.load_run = 2, b.customer_name, a.customer_name) AS customer_name,
    coalesce(b.platform, a.platform) AS platform,
    CASE WHEN b.load_run IS NULL THEN 'kept' WHEN a.load_run IS NULL THEN 'inserted'
        WHEN a.customer_name IS NOT DISTINCT FROM b.customer_name AND a.platform = b.platform
        THEN 'unchanged' ELSE 'updated' END AS merge_result
FROM {_restrict_to_run(1, tables.DIM_CUSTOMERS)} a
FULL JOIN {_restrict_to_run(2, tables.DIM_CUSTOMERS)} b USING (customer_contact)
"""

DIM_RESTAURANTS_MERGE = f"""
SELECT shop_id, coalesce(a.restaurant_name, b.restaurant_name) AS restaurant_name,
    coalesce(a.city, b.city) AS city,
    coalesce(a.seller_pincode, b.seller_pincode) AS seller_pincode,
    CASE WHEN a.load_run IS NULL THEN 'inserted'
        WHEN a.city IS NULL AND b.city IS NOT NULL THEN 'filled'
        WHEN a.seller_pincode IS NULL AND b.seller_pincode IS NOT NULL THEN 'filled'
        ELSE 'kept' END AS merge_result
FROM {_restrict_to_run(1, tables.DIM_RESTAURANTS)} a
FULL JOIN {_restrict_to_run(2, tables.DIM_RESTAURANTS)} b USING (shop_id)
"""

CAMPAIGN_RECEIPTS_UPSERT = f"""
SELECT * EXCLUDE (report_rows), {tables.DELIVERY_STATUS} AS delivery_status, report_rows
FROM (
    SELECT campaign_name, campaign_id, mobile_number, min(sent_at) AS sent_at,
        min(delivered_at) AS delivered_at, min(read_at) AS read_at, count(*) AS report_rows
    FROM ({tables.MESSAGES}) WHERE mobile_number IS NOT NULL GROUP BY 1, 2, 3
)
"""

FUNNEL_AGGREGATE_REPLACE = f"""
SELECT * FROM (
    FROM {_restrict_to_run(1, tables.AGG_FUNNEL_CONVERSION)}
    UNION ALL FROM {_restrict_to_run(2, tables.AGG_FUNNEL_CONVERSION)}
)
QUALIFY load_run = max(load_run) OVER ()
"""

PROCESSED_FILE_LEDGER = """
SELECT min(upload_seq) AS upload_seq, file_name, modified_at,
    octet_length(file_bytes) AS size_bytes,
    CASE WHEN file_name GLOB '*_report.csv' THEN 'campaign_reports'
        WHEN file_name GLOB 'data*.csv' THEN 'chat_order_lines'
        WHEN file_name GLOB 'response*.csv' THEN 'app_orders'
        WHEN file_name GLOB 'funnelanalysis*.csv' THEN 'app_funnel'
        WHEN file_name GLOB 'datewise_funnelanalysis_wa*.csv' THEN 'wa_funnel' END AS feed,
    count(*) - 1 AS skipped_uploads
FROM inbox_files WHERE feed IS NOT NULL GROUP BY 2, 3, 4, 5
"""
