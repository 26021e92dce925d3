"""Compare each job's output with its SQL definition run in DuckDB, where one exists."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery.jobs.definitions import has_sql_definition
from smeltery.jobs.registry import get_all_jobs
from tests.support import assert_matches_definition

JOBS = get_all_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
CASES = [
    *(("sample_data", name) for name in JOBS_WITH_SQL_DEFINITION),
    *(("hostile_data", name) for name in JOBS_WITH_SQL_DEFINITION),
    *(("empty_data", name) for name in JOBS),
]


def check_job(spark, folder, name, allow_broadcasts):
    session = spark.newSession()
    if not allow_broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Sessions share the catalog, so concurrent cases need unique SQL object names.
    options = (
        {"prefix": f"t{uuid.uuid4().hex}_"} if name == "warehouse_sql_access" else {}
    )
    result_df = JOBS[name](session, folder, **options)
    if has_sql_definition(name):
        assert_matches_definition(result_df, folder, name)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small data."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for dataset, name in (item.callspec.params["case"] for item in selected_items):
        folder = request.getfixturevalue(dataset)
        futures[dataset, name] = pool.submit(
            check_job, spark, folder, name, dataset != "sample_data"
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_result(outcomes, case):
    outcomes[case].result()
