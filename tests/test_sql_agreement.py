"""Test each job against its reference SQL on both typical and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tiffinlake.cli import discover_batch_jobs
from tiffinlake.plans import incremental_sql, load_sql, replays_sql, tables_sql
from tiffinlake.plans.tables import fact_campaigns
from tiffinlake.reports import (
    audits_sql,
    campaigns_sql,
    cleaning_sql,
    customers_sql,
    feed_quality_sql,
    funnels_sql,
    journeys_sql,
    products_sql,
    sales_sql,
    shops_sql,
)

SQL_MODULES = (
    audits_sql,
    campaigns_sql,
    cleaning_sql,
    customers_sql,
    feed_quality_sql,
    funnels_sql,
    incremental_sql,
    journeys_sql,
    load_sql,
    products_sql,
    replays_sql,
    sales_sql,
    shops_sql,
    tables_sql,
)

JOBS = discover_batch_jobs()
# A job's reference SQL is the constant named after the job in uppercase.
STATEMENTS = {
    name: getattr(module, name.upper())
    for name, job in JOBS.items()
    for module in SQL_MODULES
    if hasattr(module, name.upper()) and module.__name__ == f"{job.__module__}_sql"
}

parametrize_datasets = pytest.mark.parametrize("folder", ["small", "awkward"])


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir) -> dict[str, str]:
    return {"small": small_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(job: str, dataset: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, folders[dataset]), folders[dataset], STATEMENTS[job]
        )

    selected_cases = [
        (test.callspec.params["job"], test.callspec.params["folder"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@parametrize_datasets
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()


@parametrize_datasets
def test_fact_campaigns_matches_sql_and_has_single_whole_second_load_time(
    spark, folders, folder
):
    data_dir = folders[folder]
    messages = fact_campaigns(spark, data_dir)
    reference_sql = tables_sql.FACT_CAMPAIGNS_WITHOUT_LOAD_TIME
    assert_matches_sql(messages.drop("loaded_at"), data_dir, reference_sql)
    ((loaded_at,),) = messages.select("loaded_at").distinct().collect()
    assert loaded_at.microsecond == 0
