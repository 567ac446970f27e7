"""Every job against its reference SQL, on clean and on deliberately dirty tables."""

import pytest

from compare import difference, duckdb_over
from conftest import data
from reviewmart.plans import jobs
from reviewmart.plans.reference_sql import REFERENCE_SQL

# Jobs that read the Parquet sources directly (the others need staged input).
DIRECT = [name for name in REFERENCE_SQL if hasattr(jobs, name) and not name.startswith(("build_", "warehouse_"))]
SLOW = {"fact_business"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data(request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", DIRECT)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    if name in SLOW and folder.endswith("odd"):
        pytest.skip("expanded business fact is checked at sf0.001 and through its summary")
    df = getattr(jobs, name)(spark, folder)
    assert difference(df, con, REFERENCE_SQL[name]) is None


def test_ranked_reports_are_sorted(spark):
    """Order is invisible to a multiset comparison, so check it row by row."""
    folder = data("sf0.001")
    con = duckdb_over(folder)
    for name in ["elite_years", "top_reviewers", "signups_by_date", "signups_by_weekday", "latest_review",
                 "most_visited", "most_tipped", "reviews_per_year", "checkin_hours"]:
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = [tuple(r) for r in con.execute(REFERENCE_SQL[name]).fetchall()]
        assert got == want, name
