"""DuckDB reference SQL for the funnel reports."""

from tiffinlake.functions.cells_sql import percent
from tiffinlake.plans.tables_sql import APP_EVENTS, APP_FUNNEL_FIGURES, CHAT_EVENTS

BOTH_FUNNELS = f"({APP_EVENTS}) UNION ALL BY NAME ({CHAT_EVENTS})"

APP_FUNNEL_DAILY = (
    f"SELECT event_date, {APP_FUNNEL_FIGURES} FROM ({APP_EVENTS}) GROUP BY 1"
)

APP_FUNNEL_WITH_SHOPLESS = f"""
SELECT shop_id, event_date, {APP_FUNNEL_FIGURES} FROM ({APP_EVENTS}) GROUP BY 1, 2
"""

WA_FUNNEL_CONVERSION = f"""
SELECT shop_id, event_date, count(*) FILTER (action = 'VIEW_CATALOG') AS catalog_views,
    count(*) FILTER (action = 'TOFU') AS first_contacts,
    count(*) FILTER (action = 'VIEW_CART') AS cart_views,
    count(*) FILTER (action = 'CHECKOUT') AS checkouts,
    count(*) FILTER (action = 'ORDER') AS orders_placed,
    count(*) FILTER (action = 'QUERY') AS questions,
    count(DISTINCT customer_contact) AS customers,
    {percent("cart_views", "catalog_views", 2)} AS catalog_to_cart_rate,
    {percent("checkouts", "cart_views", 2)} AS cart_to_checkout_rate,
    {percent("orders_placed", "checkouts", 2)} AS checkout_to_order_rate
FROM ({CHAT_EVENTS}) GROUP BY 1, 2
"""

FUNNEL_TRAFFIC_BY_HOUR = f"""
SELECT funnel_source, dayname(local_time) AS local_dow, hour(local_time)::INT AS local_hour,
    count(*) AS event_count, count(*) FILTER (action = 'ORDER') AS order_events,
    count(DISTINCT customer_contact) AS customers, count(DISTINCT shop_id) AS shops
FROM (
    SELECT *, timestamp + to_minutes(if(funnel_source = 'whatsapp', 330, 0)) AS local_time
    FROM ({BOTH_FUNNELS})
)
GROUP BY 1, 2, 3
"""
