"""DuckDB reference SQL for the customer reports."""

from tiffinlake.plans.tables_sql import (
    AGG_CUSTOMER_BEHAVIOR,
    APP_EVENTS,
    CHAT_EVENTS,
    DIM_CUSTOMERS,
    FACT_ORDERS,
    MESSAGES,
)
from tiffinlake.reports.sales_sql import DATED_ORDERS

CUSTOMER_COHORT_RETENTION = f"""
SELECT cohort_week, ((order_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_contact) AS active_customers, count(*) AS order_count,
    coalesce(sum(order_value), 0) AS gmv, active_customers / cohort_size AS retention
FROM (
    SELECT *, count(DISTINCT customer_contact) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT *, date_trunc('week', min(order_date) OVER (PARTITION BY customer_contact))::DATE
            AS cohort_week
        FROM ({DATED_ORDERS} AND customer_contact IS NOT NULL)
    )
)
GROUP BY 1, 2, 3
"""

CUSTOMER_PROFILE = f"""
SELECT customer_contact, customer_name, coalesce(total_orders, 0) AS total_orders, last_order_date,
    customer_segment, shop_id AS favourite_shop_id, coalesce(in_app, 0) AS app_events,
    coalesce(in_chat, 0) AS wa_events, coalesce(sent, 0) AS messages,
    coalesce(opened, 0) AS messages_read
FROM ({DIM_CUSTOMERS})
FULL JOIN (
    SELECT customer_contact, count(*) AS in_app FROM ({APP_EVENTS}) GROUP BY 1
) USING (customer_contact)
FULL JOIN (
    SELECT customer_contact, count(*) AS in_chat FROM ({CHAT_EVENTS}) GROUP BY 1
) USING (customer_contact)
FULL JOIN (
    SELECT mobile_number AS customer_contact, count(*) AS sent, count(read_at) AS opened
    FROM ({MESSAGES}) GROUP BY 1
) USING (customer_contact)
LEFT JOIN ({AGG_CUSTOMER_BEHAVIOR}) USING (customer_contact)
LEFT JOIN (
    SELECT customer_contact, shop_id FROM ({FACT_ORDERS}) WHERE shop_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_contact ORDER BY count(*) DESC, shop_id) = 1
) USING (customer_contact)
WHERE customer_contact IS NOT NULL
"""
