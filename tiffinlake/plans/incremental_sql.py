"""DuckDB reference queries for the incremental loads from cumulative funnel exports."""

from tiffinlake.functions.cells_sql import strip
from tiffinlake.plans.tables_sql import FACT_FUNNEL, FACT_FUNNEL_WA


def saved_checkpoint(name: str) -> str:
    """Return a scalar subquery that reads the named inherited checkpoint."""
    return f"""(
        SELECT coalesce(max(TRY_CAST({strip("saved_text")} AS BIGINT)), -1) FROM load_checkpoints
        WHERE checkpoint_name = '{name}'
            AND regexp_full_match({strip("saved_text")}, '[+-]?[0-9]{{1,18}}')
    )"""


def _checkpoint_advance_sql(name: str, fact_sql: str) -> str:
    return f"""
    SELECT '{name}' AS checkpoint_name, {saved_checkpoint(name)} AS previous_row_id,
        count(*) AS clean_rows, count(*) FILTER (is_new) AS new_rows,
        count(DISTINCT customer_contact) FILTER (is_new) AS new_row_customers,
        coalesce(max(row_id) FILTER (is_new), {saved_checkpoint(name)}) AS saved_row_id
    FROM (SELECT *, row_id > {saved_checkpoint(name)} AS is_new FROM ({fact_sql}))
    """


APP_FUNNEL_INCREMENTAL_LOAD = f"""
SELECT * FROM ({FACT_FUNNEL}) WHERE row_id > {saved_checkpoint("app_funnel")}
"""

WA_FUNNEL_INCREMENTAL_LOAD = f"""
SELECT * FROM ({FACT_FUNNEL_WA}) WHERE row_id > {saved_checkpoint("wa_funnel")}
"""

FUNNEL_CHECKPOINT_ADVANCE = f"""
{_checkpoint_advance_sql("app_funnel", FACT_FUNNEL)}
UNION ALL {_checkpoint_advance_sql("funnel", FACT_FUNNEL)}
UNION ALL {_checkpoint_advance_sql("wa_funnel", FACT_FUNNEL_WA)}
"""
