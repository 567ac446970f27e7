"""Physical plan properties that matter at scale."""

import contextlib
import io

import pytest

from conftest import data
from reviewmart.plans import jobs

REPORTS = [
    "influential_users", "reviews_by_name", "signup_dates", "signup_weekdays", "users_by_fans",
    "user_review_dates", "top_stars", "top_stars_city", "top_stars_state", "category_stars", "top_useful",
    "top_useful_city", "top_useful_state", "category_useful", "visits", "visits_state", "visits_city",
    "tip_compliments", "category_tips", "checkin_weekdays", "checkin_weekdays_city", "elite_years",
    "top_reviewers", "signups_by_date", "signups_by_weekday", "latest_review", "top_stars_per_city",
    "top_useful_per_state", "category_totals", "most_visited", "most_visited_per_city", "most_tipped",
]
LIMITED = ["top_stars", "top_stars_city", "category_stars", "visits", "visits_state", "tip_compliments",
           "most_visited", "most_tipped"]
PER_GROUP = ["top_stars_per_city", "top_useful_per_state", "most_visited_per_city"]


def plan(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


OTHER_JOBS = [
    "fact_business", "fact_users", "source_quality_report", "reviews_per_year", "checkin_hours",
    "approx_distinct_reviewers_per_city", "approx_review_length_quantiles", "approx_busiest_businesses",
]


@pytest.mark.parametrize("name", REPORTS + OTHER_JOBS)
def test_no_cartesian_product_or_python(spark, name):
    text = plan(getattr(jobs, name)(spark, data("sf0.001")))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in text, bad


@pytest.mark.parametrize("name", REPORTS)
def test_reports_never_expand_the_facts(spark, name):
    text = plan(getattr(jobs, name)(spark, data("sf0.001")))
    assert "explode(checkin_ids" not in text and "explode(elite_years" not in text


@pytest.mark.parametrize("name", LIMITED)
def test_top_k_is_a_per_partition_top_k(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data("sf0.001")))


@pytest.mark.parametrize("name", PER_GROUP)
def test_top_k_per_group_is_limited_before_the_shuffle(spark, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, data("sf0.001")))


def test_dedup_combines_before_the_shuffle(spark):
    text = plan(jobs.dedup_reviews_by_id(spark, data("sf0.001")))
    assert "partial_min" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.dim_elite(spark, data("sf0.001")), "formatted")
    elite_scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert elite_scan and all("user_id" not in line for line in elite_scan)
    text = plan(jobs.dim_checkin(spark, data("sf0.001")), "formatted")
    assert "PushedFilters: [IsNotNull(date), IsNotNull(business_id)]" in text
