"""DuckDB reference SQL for the customer journey reports."""

from tiffinlake.functions.cells_sql import normalize_whitespace
from tiffinlake.plans.tables_sql import APP_EVENTS, CHAT_EVENTS
from tiffinlake.reports.funnels_sql import BOTH_FUNNELS

APP_SESSIONS = f"""
SELECT customer_contact, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS event_count, count(DISTINCT shop_id) AS shops, max(action_order) AS deepest_stage,
    count(*) FILTER (action = 'ORDER') AS order_events
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER own AS session_no
    FROM (
        SELECT *, timestamp > lag(timestamp) OVER own + INTERVAL 30 MINUTES AS after_pause
        FROM ({APP_EVENTS}) WHERE customer_contact IS NOT NULL
        WINDOW own AS (PARTITION BY customer_contact ORDER BY timestamp)
    )
    WINDOW own AS (PARTITION BY customer_contact ORDER BY timestamp)
)
GROUP BY customer_contact, session_no
"""

ORDERED_FUNNEL_PROGRESS = f"""
SELECT funnel_source, shop_id, count(*) AS cart_journeys, count(checkout_at) AS checkout_journeys,
    count(order_at) AS order_journeys,
    avg(date_diff('microsecond', cart_at, order_at) / 1e6) AS avg_seconds_to_order
FROM (
    SELECT *, list_min(list_filter(checkouts, lambda t: t >= cart_at)) AS checkout_at,
        list_min(list_filter(placed, lambda t: t >= checkout_at)) AS order_at
    FROM (
        SELECT funnel_source, shop_id, min(timestamp) FILTER (action = 'VIEW_CART') AS cart_at,
            list(timestamp) FILTER (action = 'CHECKOUT') AS checkouts,
            list(timestamp) FILTER (action = 'ORDER') AS placed
        FROM ({BOTH_FUNNELS}) WHERE customer_contact IS NOT NULL AND shop_id IS NOT NULL
        GROUP BY funnel_source, shop_id, customer_contact, event_date
    )
)
WHERE cart_at IS NOT NULL GROUP BY 1, 2
"""

ABANDONED_CARTS = f"""
WITH seen AS MATERIALIZED ({BOTH_FUNNELS})
SELECT * FROM (
    SELECT funnel_source, customer_contact, shop_id, event_date, max(timestamp) AS last_seen_at,
        bool_or(action = 'CHECKOUT') AS reached_checkout
    FROM seen
    WHERE action IN ('VIEW_CART', 'CHECKOUT') AND customer_contact NOTNULL AND shop_id NOTNULL
    GROUP BY 1, 2, 3, 4
) cart
WHERE last_seen_at + INTERVAL 24 HOURS
        <= (SELECT max(timestamp) FROM seen WHERE seen.funnel_source = cart.funnel_source)
    AND NOT EXISTS (
        FROM seen
        WHERE action = 'ORDER' AND seen.funnel_source = cart.funnel_source
            AND seen.customer_contact = cart.customer_contact AND seen.shop_id = cart.shop_id
            AND timestamp BETWEEN last_seen_at AND last_seen_at + INTERVAL 24 HOURS
    )
"""

WA_MESSAGE_FREQUENCIES = f"""
WITH seen AS MATERIALIZED ({CHAT_EVENTS})
SELECT action, message_text, count(*) AS event_count,
    count(DISTINCT customer_contact) AS customers, count(*) FILTER (ordered) AS followed_by_order
FROM (
    SELECT *, lower({normalize_whitespace("wa_message")}) AS message_text,
        EXISTS (
            FROM seen later
            WHERE later.action = 'ORDER' AND later.customer_contact = seen.customer_contact
                AND later.timestamp > seen.timestamp
                AND later.timestamp <= seen.timestamp + INTERVAL 60 MINUTES
        ) AS ordered
    FROM seen
)
WHERE message_text <> '' GROUP BY 1, 2
"""
