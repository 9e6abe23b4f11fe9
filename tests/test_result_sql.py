"""Each job against its expected-result SQL run by DuckDB, on the small and the odd tables."""

import pytest

from roomwise.plans import geo, marts, places
from support import assert_same_rows, duckdb_rows, spark_rows, tables_dir

ORDERED = [(marts.last_reported_summary, marts.LAST_REPORTED_SUMMARY_SQL),
           (geo.candidates, geo.GEOCODE_CANDIDATES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_matches_result_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duckdb_rows(d, sql), ordered=True)
