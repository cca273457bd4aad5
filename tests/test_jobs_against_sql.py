"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from pathlib import Path

import pytest

import riskloom
from riskloom.jobs import find_jobs
from riskloom.plans.check_sql import load_check_sql
from tests.comparing import assert_same_rows, data_folder, connect_duckdb

SQL_FILE_STEMS = {path.stem for path in Path(riskloom.__file__).parent.rglob("*.sql")}
JOBS = {name: job for name, job in find_jobs().items() if name in SQL_FILE_STEMS}
MAIN_JOBS = [name for name, job in JOBS.items() if ".recipes." not in job.__module__]


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        connect_duckdb(data_dir).sql(load_check_sql(name)).to_arrow_table(),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_sql_on_sample_tables(spark, name):
    assert_job_matches_sql(spark, name, data_folder("sf0.001"))
