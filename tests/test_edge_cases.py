"""Edge cases: empty sources, NULL keys beside subtotals, NULL-user tip copies.

All rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from reviewmart.plans import reports
from reviewmart.plans.dimensions import dim_tip
from reviewmart.plans.warehouse import Warehouse
from reviewmart.sources.catalog import Sources
from reviewmart.sources.schemas import BUSINESS, CHECKIN, ELITE, REVIEW, REVIEWER, TIP

REPORTS = [
    "influential_users", "reviews_by_name", "signup_dates", "signup_weekdays", "users_by_fans",
    "user_review_dates", "top_stars", "top_stars_city", "category_stars", "visits", "visits_state",
    "visits_city", "tip_compliments", "category_tips", "checkin_weekdays", "checkin_weekdays_city",
    "elite_years", "latest_review", "top_stars_per_city", "category_totals", "most_visited",
    "most_visited_per_city", "most_tipped",
]


def sources(spark, business=(), checkin=(), tip=(), review=(), reviewer=(), elite=()):
    return Sources(
        spark.createDataFrame(list(business), BUSINESS),
        spark.createDataFrame(list(checkin), CHECKIN),
        spark.createDataFrame(list(tip), TIP),
        spark.createDataFrame(list(review), REVIEW),
        spark.createDataFrame(list(reviewer), REVIEWER),
        spark.createDataFrame(list(elite), ELITE),
    )


def test_empty_sources_give_empty_reports(spark):
    wh = Warehouse.from_sources(sources(spark))
    for name in REPORTS:
        assert getattr(reports, name)(wh).count() == 0, name


def test_null_city_detail_row_stays_apart_from_subtotals(spark):
    day = dt.date(2020, 1, 6)
    business = [
        ("b1", "Alpha", "1 A St", None, "S1", "00001", 1.0, 1.0, "Food", None),
        ("b2", "Beta", "2 B St", "Town", "S1", "00002", 2.0, 2.0, "Food", None),
    ]
    checkin = [("b1", "2020-01-06 10:00:00"), ("b2", "2020-01-06 10:00:00, 2020-01-07 10:00:00")]
    tip = [("t", "2020-01-06", "1", "b1", "u1"), ("t", "2020-01-06", "1", "b2", "u1")]
    review = [("r1", "u1", "b1", 5, 1, 0, 0, "x", day, 0), ("r2", "u1", "b2", 4, 1, 0, 0, "y", day, 0)]
    wh = Warehouse.from_sources(sources(spark, business, checkin, tip, review))
    rows = {(r.city, r.business_name, r.grouping_level): r.num_visits for r in reports.visits_city(wh).collect()}
    assert rows == {
        ("Town", "Beta", 0): 2, ("Town", None, 1): 2,
        (None, "Alpha", 0): 1, (None, None, 1): 1,
        (None, None, 3): 3,
    }


def test_tip_copy_without_user_does_not_displace_a_good_one(spark):
    tips = [("good", "2020-01-06", "2", "b1", None), ("good", "2020-01-06", "2", "b1", "u1")]
    out = dim_tip(spark.createDataFrame(tips, TIP)).collect()
    assert len(out) == 1 and out[0].text == "good" and out[0].date == dt.date(2020, 1, 6)
    only_null_user = dim_tip(spark.createDataFrame(tips[:1], TIP))
    assert only_null_user.count() == 0


def test_business_with_unknown_review_business_is_ignored(spark):
    review = [("r1", "u1", "nowhere", 5, 1, 0, 0, "x", dt.date(2020, 1, 1), 0)]
    wh = Warehouse.from_sources(sources(spark, review=review))
    assert wh.business_summary.count() == 0
    assert wh.dim_review.where(F.col("review_id") == "r1").count() == 1
