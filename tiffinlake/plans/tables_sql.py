"""DuckDB reference SQL for each warehouse table."""

from tiffinlake.functions.cells_sql import (
    select_cleaned_cells,
    log_time,
    number,
    extract_onboarded_shop_id,
    percent,
    phone,
    strip,
    time,
    utc_time,
    to_integer_string,
)

CHAT_LINES = select_cleaned_cells("chat_order_lines")
APP_ORDERS = select_cleaned_cells("app_orders")


def platform(order_id: str, gf_prefix: str = "GFFW") -> str:
    """Return a SQL expression that derives the platform from the order ID prefix."""
    return f"""CASE WHEN {order_id} LIKE '{gf_prefix}%' THEN 'gf_whatsapp'
        WHEN {order_id} LIKE 'SWWA%' THEN 'sw_whatsapp'
        WHEN {order_id} LIKE 'SWYO%' THEN 'sw_app' ELSE 'unknown' END"""


def status(text: str, lenient: bool = True) -> str:
    """Return a SQL expression that normalizes the order status."""
    alternate_spellings = (
        "WHEN 'in progress' THEN 'In-Progress' WHEN 'canceled' THEN 'Cancelled'"
    )
    return f"""CASE lower({strip(text)})
        WHEN 'completed' THEN 'Completed' WHEN 'accepted' THEN 'Accepted'
        WHEN 'in-progress' THEN 'In-Progress' WHEN 'cancelled' THEN 'Cancelled'
        {alternate_spellings if lenient else ""} ELSE coalesce({strip(text)}, 'Unknown') END"""


DELIVERY_STATUS = """CASE WHEN read_at IS NOT NULL THEN 'Read'
    WHEN delivered_at IS NOT NULL THEN 'Delivered'
    WHEN sent_at IS NOT NULL THEN 'Sent' ELSE 'Failed' END"""

DIM_RESTAURANTS = f"""
SELECT shop_id, restaurant_name, city, seller_pincode, restaurant_name AS seller_name
FROM (
    SELECT 0 AS feed, row_seq, {strip("provider_id")} AS shop_id,
        {strip("seller_name")} AS restaurant_name, seller_city AS city,
        {number("seller_pincode")} AS seller_pincode
    FROM {CHAT_LINES}
    UNION ALL
    SELECT 1, row_seq, {strip("shop_id")}, {strip("restaurant_name")}, NULL, NULL FROM {APP_ORDERS}
)
WHERE shop_id IS NOT NULL AND restaurant_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY feed, row_seq) = 1
"""

DIM_RESTAURANTS_LOOKUP = f"""
SELECT shop_id, restaurant_name, seller_name, city, pincode
FROM (
    FROM (
        SELECT 0 AS feed, row_seq, {strip("shop_id")} AS shop_id,
            {strip("restaurant_name")} AS restaurant_name
        FROM {select_cleaned_cells("restaurant_lookup")}
        UNION ALL
        SELECT 1, row_seq, {strip("shop_id")}, restaurant_name FROM {APP_ORDERS}
    )
    WHERE shop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY feed, row_seq) = 1
)
LEFT JOIN (
    SELECT {strip("provider_id")} AS shop_id, seller_name, seller_city AS city,
        {number("seller_pincode")} AS pincode
    FROM {CHAT_LINES}
    QUALIFY row_number() OVER (PARTITION BY {strip("provider_id")} ORDER BY row_seq) = 1
) USING (shop_id)
"""

DIM_CUSTOMERS = f"""
SELECT customer_contact, customer_name, platform
FROM (
    SELECT 0 AS feed, row_seq, {phone("customer_contact")} AS customer_contact, customer_name,
        {platform("pos_order_id")} AS platform
    FROM {CHAT_LINES}
    UNION ALL
    SELECT 1, row_seq, {phone("customer_contact")}, customer_name, 'sw_app' FROM {APP_ORDERS}
)
WHERE customer_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_contact ORDER BY feed DESC, row_seq DESC) = 1
"""

_FIRST_ORDER_ROWS = f"""
FROM (
    SELECT 0 AS feed, row_seq, pos_order_id AS order_id, {time("created")} AS created_at,
        {number("total_order_value")} AS order_value, ondc_status AS raw_status, customer_name,
        {phone("customer_contact")} AS customer_contact, delivery_type,
        coalesce({number("discount")}, 0) AS discount,
        {number("delivery_distance")} AS delivery_distance,
        coalesce({extract_onboarded_shop_id("onboarded_date")}, {strip("provider_id")}) AS shop_id,
        buyer_np_name AS channel, logistic_provider_name AS logistics_provider,
        {number("logistic_provider_price")} AS logistics_price, {number("gf_price")} AS gf_price,
        cancelled_by, cancellation_remark, delivery_pincode
    FROM {CHAT_LINES}
    UNION ALL BY NAME
    SELECT 1 AS feed, row_seq, order_id, {time("created")} AS created_at,
        {number("amount_paid_by_customer")} AS order_value, order_status AS raw_status,
        customer_name, {phone("customer_contact")} AS customer_contact, delivery_type,
        coalesce({number("coupon_value")}, 0) AS discount,
        {number("delivery_distance")} AS delivery_distance, shop_id, 'app' AS channel,
        {number("total_packing_charge")} AS packing_charge,
        {number("total_delivery_charge")} AS delivery_charge,
        {number("total_convinience_charge")} AS convenience_charge,
        {number("total_menu_discount")} AS menu_discount,
        {number("total_cart_discount")} AS cart_discount,
        {number("coupon_value")} AS coupon_value, {number("total_tax")} AS tax, delivery_pincode
    FROM {APP_ORDERS}
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed, row_seq) = 1
"""


def order_fact(
    restaurants: str = DIM_RESTAURANTS,
    gf_prefix: str = "GFFW",
    lenient: bool = True,
    extra_columns: str = "",
) -> str:
    """Return the order fact SQL. Strict editions accept fewer status spellings and use boolean flags."""
    flag_type = "INT" if lenient else "BOOLEAN"
    return f"""
    SELECT order_id, created_at, order_value, {status("raw_status", lenient)} AS order_status,
        customer_name, customer_contact, delivery_type, discount, delivery_distance, shop_id,
        channel, logistics_provider, logistics_price, gf_price, cancelled_by, cancellation_remark,
        packing_charge, delivery_charge, convenience_charge, menu_discount, cart_discount,
        coupon_value, tax, {platform("order_id", gf_prefix)} AS platform, restaurant_name,
        created_at::DATE AS order_date, year(created_at)::INT AS order_year,
        month(created_at)::INT AS order_month, monthname(created_at) AS order_month_name,
        weekofyear(created_at)::INT AS order_week, hour(created_at)::INT AS order_hour,
        dayname(created_at) AS order_dow, order_value - discount AS net_revenue,
        (order_status = 'Cancelled')::{flag_type} AS is_cancelled,
        coalesce(coupon_value > 0, false)::{flag_type} AS has_coupon, {extra_columns}
    FROM ({_FIRST_ORDER_ROWS}) LEFT JOIN ({restaurants}) USING (shop_id)
    """


FACT_ORDERS = order_fact()
FACT_ORDERS_LOOKUP = order_fact(DIM_RESTAURANTS_LOOKUP, "GF", False, "delivery_pincode")

FACT_ORDER_ITEMS = f"""
SELECT order_id, product_name, {platform("order_id")} AS platform
FROM (
    SELECT pos_order_id AS order_id, item_name AS product_name FROM {CHAT_LINES}
    UNION ALL
    SELECT order_id, {strip("unnest(string_split(item_names, ','))")}
    FROM {APP_ORDERS} ANTI JOIN {CHAT_LINES} ON order_id IS NOT DISTINCT FROM pos_order_id
)
WHERE lower({strip("product_name")}) NOT IN ('', 'nan', 'none')
"""

FACT_ORDER_GEO = rf"""
SELECT order_id, {platform("order_id")} AS platform, restaurant_name,
    {to_integer_string("seller_pincode")} AS restaurant_pincode, customer_contact,
    if(feed = 0,
        list_filter(
            regexp_extract_all(delivery_pincode, '[\pL\pN_]+'),
            lambda word: regexp_full_match(word, '[0-9]{{6}}')
        )[1],
        nullif({to_integer_string(number("delivery_pincode"))}, '0')
    ) AS customer_pincode,
    if(feed = 0, nullif({strip("delivery_pincode")}, 'nan'), NULL) AS delivery_address,
    delivery_distance, created_at::DATE AS order_date
FROM ({_FIRST_ORDER_ROWS}) LEFT JOIN ({DIM_RESTAURANTS}) USING (shop_id)
"""

APP_ACTIONS = "['PDP', 'PLP', 'VIEW_CART', 'CHECKOUT', 'ORDER']"
CHAT_ACTIONS = "['VIEW_CATALOG', 'TOFU', 'VIEW_CART', 'CHECKOUT', 'ORDER', 'QUERY']"

_EVENT_CALENDAR = """timestamp::DATE AS event_date, hour(timestamp)::INT AS event_hour,
    month(timestamp)::INT AS event_month, monthname(timestamp) AS event_month_name,
    dayname(timestamp) AS event_dow"""

APP_EVENTS = f"""
SELECT row_seq, event_action AS action, event_time AS timestamp_raw, customer_number, shop_id,
    timestamp, {phone("customer_number")} AS customer_contact, {_EVENT_CALENDAR},
    list_position({APP_ACTIONS}, event_action)::INT AS action_order, 'sw_app' AS funnel_source
FROM (SELECT *, {log_time("event_time")} AS timestamp FROM {select_cleaned_cells("app_funnel")})
WHERE timestamp IS NOT NULL AND list_contains({APP_ACTIONS}, event_action)
    AND (event_action <> 'PDP' OR shop_id IS DISTINCT FROM 'shop_id')
"""

CHAT_EVENTS = f"""
SELECT row_seq, timestamp, event_action AS action,
    list_position({CHAT_ACTIONS}, event_action)::INT AS action_order, 'whatsapp' AS funnel_source,
    campaign_id, customer_code AS shop_code, shop_id,
    coalesce(restaurant_name, {strip("shop_name")}) AS restaurant_name,
    {phone("customer_number")} AS customer_contact, customer_name, misc AS wa_message,
    {_EVENT_CALENDAR}, event_status AS status
FROM (SELECT *, {utc_time("event_time")} AS timestamp FROM {select_cleaned_cells("wa_funnel")})
LEFT JOIN ({DIM_RESTAURANTS}) USING (shop_id)
WHERE timestamp IS NOT NULL AND list_contains({CHAT_ACTIONS}, event_action)
"""

_NUMBERED = (
    "SELECT row_number() OVER (ORDER BY row_seq) - 1 AS row_id, * EXCLUDE (row_seq)"
)
FACT_FUNNEL = f"{_NUMBERED} FROM ({APP_EVENTS})"
FACT_FUNNEL_WA = f"{_NUMBERED} FROM ({CHAT_EVENTS})"

MESSAGES = rf"""
SELECT row_seq, trim(regexp_replace(stem, '_+', '_', 'g'), '_') AS campaign_name, campaign_id,
    {phone("mobile_number")} AS mobile_number, day AS scheduled_date, scheduled_time,
    {time("day || 'T' || " + strip("scheduled_time"))} AS scheduled_at,
    sent_at, delivered_at, read_at, (sent_at IS NOT NULL)::INT AS is_sent,
    (delivered_at IS NOT NULL)::INT AS is_delivered, (read_at IS NOT NULL)::INT AS is_read,
    {DELIVERY_STATUS} AS delivery_status, pitch_response
FROM (
    SELECT *, {time("sent_time")} AS sent_at, {time("delivered_time")} AS delivered_at,
        {time("read_time")} AS read_at, {time("scheduled_date")} AS planned,
        if(year(planned) < 2020 AND sent_at IS NOT NULL, sent_at, planned)::DATE::VARCHAR AS day,
        regexp_replace(
            string_split(source_file, '/')[-1],
            '(_report)?(_-_report)?(_xlsx_-_report)?((?i)\.csv)?$', ''
        ) AS stem
    FROM {select_cleaned_cells("campaign_reports")}
)
"""

# Omit `loaded_at` because the load timestamp is nondeterministic.
FACT_CAMPAIGNS_WITHOUT_LOAD_TIME = f"SELECT * EXCLUDE (row_seq) FROM ({MESSAGES})"

SALES_FIGURES = f"""coalesce(sum(order_value), 0) AS gmv,
    coalesce(sum(net_revenue), 0) AS net_revenue, count(order_id) AS order_count,
    avg(order_value) AS avg_order_value, sum(discount) AS discount_given,
    sum(has_coupon)::BIGINT AS coupon_orders, sum(is_cancelled)::BIGINT AS cancelled_count,
    {percent("cancelled_count", "greatest(order_count, 1)", 2)} AS cancellation_rate"""

AGG_PLATFORM_DAILY = f"""
SELECT platform, order_date, {SALES_FIGURES} FROM ({FACT_ORDERS}) GROUP BY 1, 2
"""

AGG_RESTAURANT_DAILY = f"""
SELECT restaurant_name, shop_id, platform, order_date, {SALES_FIGURES}
FROM ({FACT_ORDERS}) GROUP BY 1, 2, 3, 4
"""

APP_FUNNEL_FIGURES = f"""count(*) FILTER (action = 'PDP') AS pdp_views,
    count(*) FILTER (action = 'PLP') AS plp_views,
    count(*) FILTER (action = 'VIEW_CART') AS cart_views,
    count(*) FILTER (action = 'CHECKOUT') AS checkouts,
    count(*) FILTER (action = 'ORDER') AS orders_placed,
    {percent("cart_views", "plp_views", 2)} AS plp_to_cart_rate,
    {percent("checkouts", "cart_views", 2)} AS cart_to_checkout_rate,
    {percent("orders_placed", "checkouts", 2)} AS checkout_to_order_rate,
    {percent("orders_placed", "plp_views", 2)} AS overall_conversion_rate"""

AGG_FUNNEL_CONVERSION = f"""
SELECT shop_id, event_date, {APP_FUNNEL_FIGURES}
FROM ({APP_EVENTS}) WHERE shop_id IS NOT NULL GROUP BY 1, 2
"""

AGG_CUSTOMER_BEHAVIOR = f"""
SELECT customer_contact, count(order_id) AS total_orders,
    coalesce(sum(order_value), 0) AS total_gmv,
    round_even(round(avg(order_value) * 100, 6), 0) / 100 AS avg_order_value,
    sum(discount) AS total_discount, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, count(DISTINCT platform) AS platforms_used,
    sum(is_cancelled)::BIGINT AS cancelled_orders, sum(has_coupon)::BIGINT AS coupon_usage,
    CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal'
        WHEN total_orders >= 2 THEN 'Repeat' ELSE 'One-time' END AS customer_segment,
    {percent("cancelled_orders", "greatest(total_orders, 1)", 2)} AS cancellation_rate
FROM ({FACT_ORDERS}) WHERE customer_contact IS NOT NULL GROUP BY 1
"""


def reads_with_orders(utc_offset: str = "0 minutes") -> str:
    """Return SQL joining messages to chat orders within 24 hours after the offset-adjusted read time."""
    return f"""
    SELECT m.row_seq AS report_seq, e.row_seq AS event_seq, campaign_name, m.campaign_id,
        mobile_number, read_at, timestamp AS ordered_at, e.campaign_id AS tagged_id
    FROM ({MESSAGES}) m JOIN ({CHAT_EVENTS}) e ON mobile_number = customer_contact
    WHERE action = 'ORDER' AND m.campaign_id IS NOT NULL
        AND timestamp + INTERVAL '{utc_offset}' BETWEEN read_at AND read_at + INTERVAL 24 HOURS
    """


AGG_CAMPAIGN_PERFORMANCE = f"""
SELECT delivery.*, coalesce(converted, 0) AS orders_after_24h,
    coalesce({percent("orders_after_24h", "read_count", 1)}, 0) AS conversion_rate_pct
FROM (
    SELECT campaign_name, campaign_id,
        first(scheduled_date ORDER BY row_seq) FILTER (scheduled_date NOTNULL) AS scheduled_date,
        count(mobile_number) AS total_recipients, count(sent_at) AS sent_count,
        count(delivered_at) AS delivered_count, count(read_at) AS read_count,
        {percent("sent_count", "total_recipients", 1)} AS sent_rate_pct,
        {percent("delivered_count", "total_recipients", 1)} AS delivered_rate_pct,
        {percent("read_count", "total_recipients", 1)} AS read_rate_pct
    FROM ({MESSAGES}) GROUP BY 1, 2
) delivery
LEFT JOIN (
    SELECT campaign_id, count(DISTINCT mobile_number) AS converted
    FROM ({reads_with_orders()}) GROUP BY 1
) USING (campaign_id)
"""
