"""DuckDB reference SQL for the data quality checks on the raw exports."""

from tiffinlake.functions.cells_sql import (
    cell,
    select_cleaned_cells,
    log_time,
    phone,
    strip,
    utc_time,
)
from tiffinlake.plans.tables_sql import (
    APP_ACTIONS,
    APP_ORDERS,
    CHAT_ACTIONS,
    CHAT_LINES,
)

_PHONE_COLUMNS = {
    "chat_order_lines": "customer_contact",
    "app_orders": "customer_contact",
    "app_funnel": "customer_number",
    "wa_funnel": "customer_number",
    "campaign_reports": "mobile_number",
}
_CELLS = "COLUMNS(* EXCLUDE (row_seq, source_file, arrived_at))"

PHONE_NORMALIZATION = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, {column} AS raw_phone, {phone(column)} AS phone, count(*) AS row_count
    FROM {select_cleaned_cells(feed)} WHERE {column} IS NOT NULL GROUP BY {column}
    """ for feed, column in _PHONE_COLUMNS.items())

TIMESTAMP_VALIDATION = f"""
SELECT row_seq, event_time AS timestamp_raw, {log_time("event_time")} AS event_timestamp,
    event_timestamp IS NOT NULL AS is_valid_timestamp
FROM {select_cleaned_cells("app_funnel")}
"""

FEED_MISSING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, column_name, count(row_seq) AS row_count,
        count(row_seq) - count(value) AS null_count,
        count(value) - count({cell("value")}) AS token_count,
        count({cell("value")}) FILTER ({strip("value")} = '') AS blank_count,
        count(DISTINCT {cell("value")}) FILTER ({strip("value")} <> '') AS distinct_count
    FROM (FROM {feed} UNION ALL BY NAME SELECT NULL AS row_seq)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CELLS}))
    GROUP BY column_name
    """ for feed in (*_PHONE_COLUMNS, "restaurant_lookup"))

FUNNEL_REJECT_COUNTS = f"""
SELECT feed, source_file, count(*) AS raw_rows, count(*) FILTER (no_time) AS bad_time,
    count(*) FILTER (no_action) AS bad_action, count(*) FILTER (garbage) AS garbage_pdp,
    count(*) FILTER (no_time OR no_action OR garbage) AS dropped_rows,
    raw_rows - dropped_rows AS kept_rows
FROM (
    SELECT 'app_funnel' AS feed, source_file, {log_time("event_time")} IS NULL AS no_time,
        list_contains({APP_ACTIONS}, event_action) IS NOT TRUE AS no_action,
        event_action = 'PDP' AND shop_id = 'shop_id' AS garbage
    FROM app_funnel
    UNION ALL
    SELECT 'wa_funnel', source_file, {utc_time("event_time")} IS NULL,
        list_contains({CHAT_ACTIONS}, event_action) IS NOT TRUE, false
    FROM wa_funnel
)
GROUP BY 1, 2
"""


def _overlap_sql(
    entity: str, chat_key: str, app_key: str, counted: str = "key IS NOT NULL"
) -> str:
    return f"""
    SELECT '{entity}' AS entity, count(*) FILTER (in_chat) AS chat_keys,
        count(*) FILTER (in_app) AS app_keys, count(*) FILTER (in_chat AND in_app) AS shared_keys,
        app_keys - shared_keys AS app_only_keys
    FROM (
        SELECT bool_or(is_chat) AS in_chat, bool_or(NOT is_chat) AS in_app
        FROM (
            SELECT true AS is_chat, {chat_key} AS key FROM {CHAT_LINES}
            UNION ALL SELECT false, {app_key} FROM {APP_ORDERS}
        )
        WHERE {counted} GROUP BY key
    )
    """


FEED_OVERLAP_COUNTS = " UNION ALL ".join(
    [
        _overlap_sql(
            "shop",
            f"if(seller_name IS NULL, NULL, {strip('provider_id')})",
            f"if(restaurant_name IS NULL, NULL, {strip('shop_id')})",
        ),
        _overlap_sql("order", "pos_order_id", "order_id", counted="true"),
        _overlap_sql("customer", phone("customer_contact"), phone("customer_contact")),
    ]
)

RELOAD_DUPLICATE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, source_file, count(*) AS row_count,
        count(*) FILTER (copy_no = 1) AS original_rows,
        count(*) FILTER (copy_no > 1 AND original_file = source_file) AS repeats_in_file,
        count(*) FILTER (original_file <> source_file) AS repeats_of_other_file
    FROM (
        SELECT source_file, row_number() OVER copies AS copy_no,
            first(source_file) OVER copies AS original_file
        FROM (SELECT row_seq, source_file, list_value(*{_CELLS}) AS cells FROM {select_cleaned_cells(feed)})
        WINDOW copies AS (PARTITION BY cells ORDER BY row_seq)
    )
    GROUP BY source_file
    """ for feed in _PHONE_COLUMNS)
