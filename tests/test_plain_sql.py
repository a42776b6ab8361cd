"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gavelworks.catalog import discover_jobs
from gavelworks.plain_sql import load_sql, statement_names
from tests.support import assert_matches_sql

JOBS = discover_jobs()

# These jobs may serialise a JSON value differently from DuckDB.
JSON_COLUMNS = dict.fromkeys(
    ["people_interval_export", "people_export_backfill", "people_export_stream"],
    ["properties"],
)


@pytest.mark.parametrize("name", sorted(JOBS.keys() & statement_names()))
def test_job_matches_reference_sql(spark, name, awkward, sample, empty):
    def run_and_compare(data_dir):
        result_df = JOBS[name](spark.newSession(), data_dir)
        assert_matches_sql(
            result_df, load_sql(name), data_dir, JSON_COLUMNS.get(name, ())
        )

    # Jobs this small leave most cores idle, so run the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(run_and_compare, [awkward, sample, empty]))
