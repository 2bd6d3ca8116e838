"""DuckDB reference SQL for the product reports."""

from tiffinlake.functions.cells_sql import strip
from tiffinlake.plans.tables_sql import FACT_ORDER_ITEMS, FACT_ORDERS

_BASKETS = f"""
SELECT DISTINCT order_id, {strip("product_name")} AS product_name
FROM ({FACT_ORDER_ITEMS}) WHERE order_id IS NOT NULL
"""

TOP_PRODUCTS_PER_RESTAURANT = f"""
SELECT shop_id,
    row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, product_name)::INT
        AS product_rank,
    restaurant_name, product_name, count(*) AS order_count
FROM ({_BASKETS}) JOIN ({FACT_ORDERS}) USING (order_id)
WHERE is_cancelled = 0 AND shop_id IS NOT NULL
GROUP BY shop_id, restaurant_name, product_name
QUALIFY product_rank <= 5
"""

PRODUCT_PAIRS = f"""
WITH baskets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS holding FROM ({_BASKETS})
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
    a.holding AS orders_a, b.holding AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""
