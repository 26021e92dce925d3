"""Check that the documented job list stays in sync with the code."""

from pathlib import Path

import pytest

from smeltery.jobs.definitions import has_sql_definition, get_sql_definition
from smeltery.jobs.registry import get_all_jobs
from tests.support import connect_duckdb

JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


@pytest.mark.skipif(
    not JOBS_DOC_PATH.exists(), reason="the documentation is not in this checkout"
)
def test_every_job_is_documented_with_description_and_columns(empty_data):
    doc_text = JOBS_DOC_PATH.read_text(encoding="utf-8")
    connection = connect_duckdb(empty_data)
    for name, job in get_all_jobs().items():
        expected_row = f"| `{name}` | {job.__doc__} | "
        if has_sql_definition(name):
            expected_row += (
                ", ".join(connection.sql(get_sql_definition(name)).columns) + " |"
            )
        assert expected_row in doc_text
