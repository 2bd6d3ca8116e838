"""DuckDB reference queries for the sales reports."""

from tiffinlake.functions.cells_sql import strip
from tiffinlake.plans.tables_sql import DIM_RESTAURANTS, FACT_ORDER_GEO, FACT_ORDERS

DATED_ORDERS = (
    f"FROM ({FACT_ORDERS}) WHERE order_id IS NOT NULL AND order_date IS NOT NULL"
)

PLATFORM_CALENDAR_ROLLUP = f"""
SELECT grain,
    CASE grain WHEN 'week' THEN date_trunc('week', order_date)
        WHEN 'month' THEN date_trunc('month', order_date) END::DATE AS period_start,
    shown AS platform, count(*) AS order_count, sum(is_cancelled)::BIGINT AS cancelled_count,
    coalesce(sum(order_value), 0) AS gmv, coalesce(sum(net_revenue), 0) AS net_revenue,
    count(DISTINCT customer_contact) AS customers
FROM (
    SELECT *, unnest(['week', 'month', 'total']) AS grain
    FROM (SELECT *, unnest([platform, 'all']) AS shown FROM ({DATED_ORDERS}))
)
GROUP BY 1, 2, 3
"""

RESTAURANT_MONTHLY_RANKING = f"""
WITH monthly AS (
    SELECT shop_id, date_trunc('month', order_date)::DATE AS month_start, shops.restaurant_name,
        city, count(*) AS order_count, coalesce(sum(order_value), 0) AS gmv
    FROM ({DATED_ORDERS}) JOIN ({DIM_RESTAURANTS}) shops USING (shop_id)
    WHERE is_cancelled = 0 GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER (PARTITION BY city, month_start ORDER BY order_count DESC)::INT AS city_rank,
    order_count / sum(order_count) OVER (PARTITION BY city, month_start) AS city_share,
    (
        SELECT coalesce(max(earlier.order_count), 0) FROM monthly earlier
        WHERE earlier.shop_id = monthly.shop_id
            AND earlier.month_start + INTERVAL 1 MONTH = monthly.month_start
    ) AS previous_orders
FROM monthly
"""

RESTAURANT_ROLLING_WEEK = f"""
WITH sold AS MATERIALIZED ({DATED_ORDERS} AND shop_id IS NOT NULL)
SELECT days.shop_id, day AS order_date, count(*) FILTER (sold.order_date = day) AS order_count,
    count(order_id) AS orders_7d, coalesce(sum(order_value), 0) AS gmv_7d,
    count(*) FILTER (is_cancelled = 1) AS cancelled_7d,
    cancelled_7d / nullif(orders_7d, 0) AS cancelled_share_7d
FROM (
    SELECT shop_id,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sold GROUP BY 1
) days
LEFT JOIN sold ON sold.shop_id = days.shop_id AND sold.order_date BETWEEN day - 6 AND day
GROUP BY 1, 2
"""

CANCELLATION_BREAKDOWN = f"""
SELECT platform, coalesce(nullif(lower({strip("cancelled_by")}), ''), 'unknown') AS cancelled_by,
    coalesce(nullif(lower({strip("cancellation_remark")}), ''), 'unknown') AS reason,
    count(*) AS cancelled_orders, coalesce(sum(order_value), 0) AS lost_value,
    count(*) / sum(count(*)) OVER (PARTITION BY platform) AS platform_share
FROM ({FACT_ORDERS}) WHERE is_cancelled = 1 GROUP BY 1, 2, 3
"""

ORDER_CHARGES_BY_DISTANCE = f"""
SELECT platform, logistics_provider,
    CASE WHEN delivery_distance >= 10 THEN 10
        WHEN delivery_distance >= 0 THEN floor(delivery_distance) END::INT AS km_band,
    count(*) AS order_count, avg(order_value) AS avg_order_value,
    avg(logistics_price) AS avg_logistics_price, avg(delivery_charge) AS avg_delivery_charge,
    avg(gf_price) AS avg_gf_price
FROM ({FACT_ORDERS}) WHERE is_cancelled = 0 AND order_id IS NOT NULL GROUP BY 1, 2, 3
"""

DELIVERY_LANES = f"""
SELECT restaurant_pincode, customer_pincode, count(*) AS order_count,
    count(DISTINCT customer_contact) AS customers, avg(delivery_distance) AS avg_distance,
    median(delivery_distance) AS median_distance, max(delivery_distance) AS max_distance
FROM ({FACT_ORDER_GEO})
WHERE order_id IS NOT NULL AND restaurant_pincode IS NOT NULL AND customer_pincode IS NOT NULL
GROUP BY 1, 2
"""
