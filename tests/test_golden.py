"""A small invented data set whose answers can be checked by hand.

b1 repeats a category, b1 and b2 share an address, b1 and b3 share a name and
b4 has no category; b3 has a junk check-in; one tip differs only by user,
one count is not a number and one text is NULL; r5 lacks text so it counts
for its user but not its business; u3 is not elite.  All values are made up
for the test.
"""

import datetime as dt

import pytest

from reviewmart.plans import reports
from reviewmart.plans.warehouse import MartBuilder, Warehouse
from reviewmart.sources.catalog import Sources
from reviewmart.sources.schemas import BUSINESS, CHECKIN, ELITE, REVIEW, REVIEWER, TIP


def hours(**days):
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    return tuple(days.get(n) for n in names)


D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    business = spark.createDataFrame(
        [
            ("b1", "Cafe One", "1 Main St", "Dijon", "BFC", "21000", 47.25, 5.0, "Food, Cafes, Food", hours(Monday="8:0-17:0")),
            ("b2", "Book Nook", "1 Main St", "Dijon", "BFC", "21000", 47.25, 5.0, "Books", None),
            ("b3", "Cafe One", "9 Quay Rd", "Lyon", "ARA", "69001", 45.75, 4.75, "Food", hours(Sunday="0:0-0:0")),
            ("b4", "No Tags", "2 Hill St", "Lyon", "ARA", "69002", 45.5, 4.5, None, None),
        ],
        BUSINESS,
    )
    checkin = spark.createDataFrame(
        [
            ("b1", "2020-01-06 09:00:00, 2020-01-06 18:00:00, 2020-01-07 10:00:00"),
            ("b2", "2020-01-06 11:00:00"),
            ("b3", "2020-01-12 12:00:00, junk"),
            ("b4", None),
        ],
        CHECKIN,
    )
    tip = spark.createDataFrame(
        [
            ("good", "2020-01-06 09:30:00", "2", "b1", "u1"),
            ("good", "2020-01-06 09:30:00", "2", "b1", "u2"),
            ("busy", "2020-01-07 10:30:00", "1", "b1", "u2"),
            ("quiet", "2020-01-06 11:30:00", "x", "b2", "u1"),
            ("view", "2020-01-12 12:30:00", "4", "b3", "u3"),
            (None, "2020-01-12 13:00:00", "9", "b3", "u1"),
        ],
        TIP,
    )
    review = spark.createDataFrame(
        [
            ("r1", "u1", "b1", 5, 2, 0, 1, "great", D(2020, 1, 6), 0),
            ("r2", "u2", "b1", 3, 1, 1, 0, "fine", D(2020, 1, 7), 1),
            ("r3", "u1", "b2", 4, 0, 0, 0, "calm", D(2020, 2, 1), 98),
            ("r4", "u3", "b3", 2, 5, 0, 2, "slow", D(2020, 3, 1), 99),
            ("r5", "u2", "b3", 1, 7, 0, 0, None, D(2020, 3, 2), 150),
            ("r6", "u1", "b4", 5, 1, 0, 0, "nice", D(2020, 4, 1), 2),
        ],
        REVIEW,
    )
    reviewer = spark.createDataFrame(
        [
            ("u1", "Sam", D(2015, 1, 5), 10, 4.5, 30),
            ("u2", "Sam", D(2015, 1, 12), 3, 2.0, 7),
            ("u3", "Kim", D(2015, 1, 5), 99, 2.0, 1),
        ],
        REVIEWER,
    )
    elite = spark.createDataFrame([("u1", 2018), ("u1", 2019), ("u1", 2019), ("u2", 2019)], ELITE)
    sources = Sources(business, checkin, tip, review, reviewer, elite)
    return MartBuilder(sources), Warehouse.from_sources(sources)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dimension_sizes(golden):
    b, _ = golden
    sizes = {n: b.table(n).count() for n in ["dim_category", "dim_checkin", "dim_location", "dim_tip", "dim_elite", "dim_time"]}
    assert sizes == {"dim_category": 4, "dim_checkin": 4, "dim_location": 3, "dim_tip": 4, "dim_elite": 2, "dim_time": 2}
    assert b.clean_reviews.count() == 5


def test_fact_sizes_and_laws(golden):
    b, _ = golden
    fb = b.fact_business
    assert dict(fb.groupBy("business_id").count().collect()) == {"b1": 8, "b2": 1, "b3": 1}
    fu = b.fact_users
    assert dict(fu.groupBy("user_id").count().collect()) == {"u1": 6, "u2": 2}
    law_b = sum(r.n_categories * r.n_checkin_days * r.n_reviews for r in b.business_summary.collect())
    law_u = sum(r.n_reviews * r.n_elite_years for r in b.user_summary.collect())
    assert (law_b, law_u) == (10, 8)


def test_business_totals(golden):
    b, _ = golden
    got = {r.business_id: (r.reviews_stars_count, r.reviews_useful_count, r.tip_compliments_count)
           for r in b.business_summary.collect()}
    assert got == {"b1": (8, 3, 3), "b2": (4, 0, 0), "b3": (2, 5, 4)}


def test_user_reports(golden):
    _, wh = golden
    assert [(r.user_id, r.elite_years) for r in reports.influential_users(wh).collect()] == [("u1", 6), ("u2", 2)]
    assert rows(reports.reviews_by_name(wh)) == rows_of([("Sam", 194, 0), (None, 194, 1)])
    assert [(r.member_since, r.frequency) for r in reports.signup_dates(wh).collect()] == [
        (D(2015, 1, 5), 6), (D(2015, 1, 12), 2)]


def rows_of(values):
    return sorted(values, key=str)


def test_business_reports(golden):
    _, wh = golden
    assert [tuple(r) for r in reports.top_stars(wh).collect()] == [("Cafe One", 8), ("Book Nook", 4), ("Cafe One", 2)]
    assert [tuple(r) for r in reports.category_stars(wh).collect()] == [
        (None, 70, 1), ("Food", 34, 0), ("Cafes", 32, 0), ("Books", 4, 0)]
    assert [tuple(r) for r in reports.category_useful(wh).collect()] == [
        (None, 29, 1), ("Food", 17, 0), ("Cafes", 12, 0), ("Books", 0, 0)]
    assert [tuple(r) for r in reports.visits(wh).collect()] == [(None, 10, 1), ("Cafe One", 9, 0), ("Book Nook", 1, 0)]
    assert [tuple(r) for r in reports.visits_state(wh).collect()] == [
        ("ARA", "Cafe One", 1, 0), ("ARA", None, 1, 1), ("BFC", None, 9, 1), ("BFC", "Cafe One", 8, 0),
        ("BFC", "Book Nook", 1, 0), (None, None, 10, 3)]
    assert [tuple(r) for r in reports.category_tips(wh).collect()] == [
        (None, 28, 1), ("Food", 16, 0), ("Cafes", 12, 0), ("Books", 0, 0)]
    assert [tuple(r) for r in reports.checkin_weekdays(wh).collect()] == [("Monday", 2), ("Sunday", 1), ("Tuesday", 1)]


def test_tip_compliments_all_groupings(golden):
    _, wh = golden
    got = rows(reports.tip_compliments(wh))
    want = rows_of([
        (None, None, 28, 3),
        (None, "Cafe One", 28, 2), (None, "Book Nook", 0, 2),
        ("b1", None, 24, 1), ("b1", "Cafe One", 24, 0),
        ("b3", None, 4, 1), ("b3", "Cafe One", 4, 0),
        ("b2", None, 0, 1), ("b2", "Book Nook", 0, 0),
    ])
    assert got == want


def test_titled_reports(golden):
    _, wh = golden
    assert [tuple(r) for r in reports.elite_years(wh).collect()] == [("u1", "Sam", 10, 2), ("u2", "Sam", 3, 1)]
    totals = {r.category: (r.stars, r.useful, r.compliments, r.grouping_level) for r in reports.category_totals(wh).collect()}
    assert totals == {"Food": (10, 8, 7, 0), "Cafes": (8, 3, 3, 0), "Books": (4, 0, 0, 0), None: (14, 8, 7, 1)}
    latest = {r.user_id: (r.review_id, r.latest_review_date) for r in reports.latest_review(wh).collect()}
    assert latest == {"u1": ("r6", D(2020, 4, 1)), "u2": ("r5", D(2020, 3, 2))}
    assert [(r.business_id, r.visit_days) for r in reports.most_visited(wh).collect()] == [
        ("b1", 2), ("b2", 1), ("b3", 1)]
    assert [(r.business_id, r.tips, r.compliments) for r in reports.most_tipped(wh).collect()] == [
        ("b1", 2, 3), ("b3", 1, 4), ("b2", 1, 0)]


def test_reports_by_hand(golden):
    """u1 has three reviews and two elite years, u2 two and one; b1 totals 8 stars, b2 4 and b3 2."""
    _, wh = golden
    assert rows(reports.signup_weekdays(wh)) == [("MONDAY", 2), ("MONDAY", 6)]
    assert [tuple(r) for r in reports.users_by_fans(wh).collect()] == [("u1", "Sam", 10, 30), ("u2", "Sam", 3, 7)]
    assert rows(reports.user_review_dates(wh)) == rows_of([
        ("u1", D(2020, 1, 6), 4.5, "r1"), ("u1", D(2020, 2, 1), 4.5, "r3"), ("u1", D(2020, 4, 1), 4.5, "r6"),
        ("u2", D(2020, 1, 7), 2.0, "r2"), ("u2", D(2020, 3, 2), 2.0, "r5")])
    by_city = [("Dijon", "Cafe One", 8), ("Dijon", "Book Nook", 4), ("Lyon", "Cafe One", 2)]
    assert [tuple(r) for r in reports.top_stars_city(wh).collect()] == by_city
    assert [tuple(r) for r in reports.top_useful_city(wh).collect()] == by_city  # ranks stars, as its title does not say
    assert [tuple(r) for r in reports.top_stars_state(wh).collect()] == [("BFC", "Cafe One", 8), ("BFC", "Book Nook", 4), ("ARA", "Cafe One", 2)]
    assert [tuple(r) for r in reports.top_useful(wh).collect()] == [("Cafe One", 5), ("Cafe One", 3), ("Book Nook", 0)]
    assert [tuple(r) for r in reports.top_useful_state(wh).collect()] == [("ARA", "Cafe One", 5), ("BFC", "Cafe One", 3), ("BFC", "Book Nook", 0)]
    assert rows(reports.visits_city(wh)) == rows_of([
        ("Dijon", None, 9, 1), ("Dijon", "Cafe One", 8, 0), ("Dijon", "Book Nook", 1, 0),
        ("Lyon", "Cafe One", 1, 0), ("Lyon", None, 1, 1), (None, None, 10, 3)])
    assert rows(reports.checkin_weekdays_city(wh)) == [("Dijon", "Monday", 2), ("Dijon", "Tuesday", 1), ("Lyon", "Sunday", 1)]


def test_open_days_per_category(golden):
    from reviewmart.plans.trends import category_open_days

    b, _ = golden
    got = {(r.category, r.day): (r.businesses, r.open_businesses, r.open_share) for r in category_open_days(b.dim_category, b.businesses).collect()}
    assert len(got) == 21
    assert got["Food", "Monday"] == (2, 1, 0.5) and got["Cafes", "Monday"] == (1, 1, 1.0)
    assert got["Food", "Sunday"] == (2, 0, 0.0) and got["Books", "Monday"] == (1, 0, 0.0)


def test_links_keep_entities_outside_the_marts(golden):
    b, _ = golden
    places = {r.business_id: r.location_id for r in b.business_location_link.collect()}
    assert places.keys() == {"b1", "b2", "b3", "b4"} and places["b1"] == places["b2"] != places["b4"]
    assert [r[:2] for r in rows(b.user_elite_link)] == [("u1", 2018), ("u1", 2019), ("u2", 2019)]


def test_reviewer_activity(golden):
    from reviewmart.plans.trends import reviewer_activity_by_year

    b, _ = golden
    assert rows(reviewer_activity_by_year(b.reviews, b.sources.elite)) == [
        ("u1", 2018, 0, True), ("u1", 2019, 0, True), ("u1", 2020, 3, False),
        ("u2", 2019, 0, True), ("u2", 2020, 2, False), ("u3", 2020, 1, False),
    ]
