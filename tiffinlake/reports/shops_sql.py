"""DuckDB reference query for grouping shop IDs that belong to the same restaurant."""

from tiffinlake.functions.cells_sql import extract_onboarded_shop_id, strip
from tiffinlake.plans.tables_sql import CHAT_LINES

SHOP_IDENTITY_GROUPS = f"""
WITH RECURSIVE
    ids AS MATERIALIZED (
        SELECT DISTINCT {strip("provider_id")} AS a, {strip(extract_onboarded_shop_id("onboarded_date"))} AS b
        FROM {CHAT_LINES}
    ),
    links AS (SELECT a, b FROM ids UNION SELECT b, a FROM ids),
    reached(shop_id, other) AS (
        SELECT a, a FROM links WHERE a <> ''
        UNION
        SELECT shop_id, b FROM reached JOIN links ON other = a WHERE b <> ''
    )
SELECT shop_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""
