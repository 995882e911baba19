"""Every job with reference SQL returns exactly what DuckDB returns on the same tables."""

import os

import pytest

from corpforest import jobs
from corpforest.oracles import oracle_queries
from tests.golden import write_csv_inputs
from tests.reference_compare import duckdb_rows, rows_of

NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, scratch_dir, name, folder):
    source = path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    if name in ("enriched_reload", "lookup_report", "stored_tree_edges"):
        jobs.rebuild_enriched(spark, path)  # these read only what was stored
    if name == "stale_serving_check":
        jobs.serving_table(spark, path)
    if name == "rebuild_from_csv":
        source = write_csv_inputs(spark, path, scratch_dir)
    got = rows_of(getattr(jobs, name)(spark, source).collect())
    expected = duckdb_rows(path, oracle_queries()[name])
    assert got == expected
