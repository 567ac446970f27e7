"""Reference SQL (DuckDB dialect) stating what each warehouse query returns.

Each constant is one self-contained statement over the raw source tables,
registered as views named ``business``, ``checkin``, ``tip``, ``review``,
``reviewer``, ``elite`` and ``review_arrival``.  The statements follow the definitions
literally - in particular the reports are computed over fully expanded wide
facts - so they check the Spark plans, which avoid expanding the facts, by
an independent route.  Row order is not part of the comparison; each ranked
report ends in an ORDER BY that mirrors the Spark order anyway.

Surrogate keys are written with the same encoding as
:mod:`reviewmart.functions.keys`: ``<byte length>:<text>`` or ``N`` per part,
joined by ``|``, first 16 hex digits of the MD5 read as a signed BIGINT.
Floating-point parts print identically in both engines for plain decimal
magnitudes (1e-3 .. 1e7), which covers coordinates.
"""

from __future__ import annotations


def _text(part: str) -> str:
    return (
        f"CASE WHEN ({part}) IS NULL THEN 'N' ELSE "
        f"CAST(strlen(CAST(({part}) AS VARCHAR)) AS VARCHAR) || ':' || CAST(({part}) AS VARCHAR) END"
    )


def _key(*parts: str) -> str:
    text = " || '|' || ".join(_text(p) for p in parts)
    digest = f"CAST(('0x' || substr(md5({text}), 1, 16)) AS UBIGINT)"
    return (
        f"CAST(CAST({digest} AS HUGEINT) - CASE WHEN {digest} >= CAST(9223372036854775808 AS UBIGINT) "
        f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE CAST(0 AS HUGEINT) END AS BIGINT)"
    )


def _date_prefix(col: str) -> str:
    return (
        f"CAST(try_strptime(NULLIF(regexp_extract({col}, '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(\\D|$)', 1), ''), "
        f"'%Y-%m-%d') AS DATE)"
    )


def _whole(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(regexp_replace({col}, '\\s', '', 'g') AS BIGINT) END"
    )


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_COLUMNS = {
    "business": [
        "business_id", "name", "address", "city", "state", "postal_code",
        "latitude", "longitude", "categories", "hours",
    ],
    "review": [
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
        "text", "date", "spark_partition",
    ],
    "reviewer": ["user_id", "name", "member_since", "fans", "average_stars", "review_count"],
}
_DOUBLES = {"latitude", "longitude", "average_stars"}


def _missing(col: str) -> str:
    if col == "hours":
        inner = " + ".join(f"CAST(hours.{d} IS NULL AS INTEGER)" for d in WEEKDAYS)
        return f"(CASE WHEN hours IS NULL THEN 1 ELSE {inner} END)"
    if col in _DOUBLES:
        return f"CAST(({col} IS NULL OR isnan({col})) AS INTEGER)"
    return f"CAST({col} IS NULL AS INTEGER)"


def _order(col: str) -> str:
    if col == "hours":
        return ", ".join(["hours IS NULL"] + [f"hours.{d} ASC NULLS LAST" for d in WEEKDAYS])
    return f"{col} ASC NULLS LAST"


def _dedup(table: str, key: str) -> str:
    cols = _COLUMNS[table]
    missing = " + ".join(_missing(c) for c in cols)
    order = ", ".join(_order(c) for c in cols)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {missing}, {order}) AS rn FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


_TOTALS = (
    "CAST(sum(useful) AS BIGINT) AS reviews_useful_count, CAST(sum(cool) AS BIGINT) AS reviews_cool_count, "
    "CAST(sum(funny) AS BIGINT) AS reviews_funny_count, CAST(sum(stars) AS BIGINT) AS reviews_stars_count"
)
_TOTAL_NAMES = "reviews_useful_count, reviews_cool_count, reviews_funny_count, reviews_stars_count"

# Every warehouse table as a common table expression over the raw sources.
WAREHOUSE_CTES = f"""
reviews_u AS ({_dedup("review", "review_id")}),
businesses_u AS ({_dedup("business", "business_id")}),
reviewers_u AS ({_dedup("reviewer", "user_id")}),
clean AS (
  SELECT * FROM reviews_u
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL AND text IS NOT NULL
    AND date IS NOT NULL AND spark_partition IS NOT NULL),
dim_category AS (
  SELECT business_id, category, {_key("business_id", "category")} AS category_id
  FROM (SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category
        FROM businesses_u WHERE categories IS NOT NULL)),
checkin_items AS (
  SELECT business_id, unnest(string_split(date, ',')) AS item
  FROM checkin WHERE date IS NOT NULL AND business_id IS NOT NULL),
checkin_days AS (
  SELECT DISTINCT business_id, day AS date
  FROM (SELECT business_id, {_date_prefix("item")} AS day FROM checkin_items) WHERE day IS NOT NULL),
dim_checkin AS (SELECT business_id, date, {_key("business_id", "date")} AS checkin_id FROM checkin_days),
dim_hours AS (
  SELECT business_id, {", ".join(f"coalesce(hours.{d}, '00:00-00:00') AS {d.lower()}" for d in WEEKDAYS)},
         {_key("business_id")} AS hours_id
  FROM businesses_u),
unpivot_hours AS (
  {" UNION ALL ".join(f"SELECT business_id, '{d}' AS day, hours.{d} AS hour FROM businesses_u" for d in WEEKDAYS)}),
locations AS (
  SELECT business_id, address AS location, city, state, postal_code, latitude, longitude, name AS business_name,
         {_key("address", "city", "state", "postal_code", "latitude + 0.0", "longitude + 0.0")} AS location_id
  FROM businesses_u),
dim_location AS (
  SELECT location_id, location, city, state, postal_code, latitude, longitude, min(business_name) AS business_name
  FROM locations GROUP BY location_id, location, city, state, postal_code, latitude, longitude),
dim_tip AS (
  SELECT {_key("business_id", "compliment_count", "date", "text")} AS tip_id, business_id, text,
         {_date_prefix("date")} AS date, compliment_count
  FROM (SELECT DISTINCT business_id, compliment_count, date, text FROM tip
        WHERE text IS NOT NULL AND date IS NOT NULL AND compliment_count IS NOT NULL
          AND business_id IS NOT NULL AND user_id IS NOT NULL)),
business_tip_totals AS (
  SELECT business_id, CAST(sum({_whole("compliment_count")}) AS BIGINT) AS tip_compliments_count
  FROM dim_tip GROUP BY business_id),
dim_review AS (SELECT review_id, text, date FROM reviews_u WHERE user_id IS NOT NULL),
review_bus AS (SELECT review_id, business_id, user_id FROM reviews_u WHERE user_id IS NOT NULL),
elite_link AS (SELECT DISTINCT user_id, year FROM elite WHERE user_id IS NOT NULL AND year IS NOT NULL),
dim_elite AS (SELECT DISTINCT year, {_key("year")} AS elite_id FROM elite WHERE year IS NOT NULL),
dim_time AS (
  SELECT DISTINCT member_since, CAST(year(member_since) AS INTEGER) AS member_year,
         CAST(month(member_since) AS INTEGER) AS member_month, CAST(day(member_since) AS INTEGER) AS member_day,
         {_key("member_since")} AS date_id
  FROM reviewers_u WHERE member_since IS NOT NULL),
business_review_totals AS (
  SELECT c.review_id, c.business_id, t.reviews_useful_count, t.reviews_cool_count, t.reviews_funny_count,
         t.reviews_stars_count
  FROM clean c JOIN (SELECT business_id, {_TOTALS} FROM clean GROUP BY business_id) t USING (business_id)),
user_review_totals AS (
  SELECT r.review_id, r.user_id, t.reviews_useful_count, t.reviews_cool_count, t.reviews_funny_count,
         t.reviews_stars_count
  FROM reviews_u r JOIN (SELECT user_id, {_TOTALS} FROM reviews_u WHERE user_id IS NOT NULL GROUP BY user_id) t
       USING (user_id)),
users_ok AS (
  SELECT * FROM reviewers_u
  WHERE name IS NOT NULL AND member_since IS NOT NULL AND fans IS NOT NULL AND average_stars IS NOT NULL
    AND NOT isnan(average_stars) AND review_count IS NOT NULL),
fact_users AS (
  SELECT DISTINCT u.user_id, r.review_id, r.reviews_useful_count, r.reviews_cool_count, r.reviews_funny_count,
         r.reviews_stars_count, e.elite_id, {_key("u.member_since")} AS date_id, u.fans, u.average_stars, u.name,
         u.review_count
  FROM user_review_totals r
  JOIN users_ok u USING (user_id)
  JOIN elite_link l USING (user_id)
  JOIN dim_elite e USING (year)
  WHERE r.reviews_useful_count IS NOT NULL AND r.reviews_cool_count IS NOT NULL
    AND r.reviews_funny_count IS NOT NULL AND r.reviews_stars_count IS NOT NULL),
user_summary AS (
  SELECT user_id, any_value(name) AS name, any_value(fans) AS fans, any_value(average_stars) AS average_stars,
         any_value(review_count) AS review_count, any_value(t.member_since) AS member_since,
         any_value(f.date_id) AS date_id, count(DISTINCT review_id) AS n_reviews,
         count(DISTINCT elite_id) AS n_elite_years,
         any_value(reviews_useful_count) AS reviews_useful_count, any_value(reviews_cool_count) AS reviews_cool_count,
         any_value(reviews_funny_count) AS reviews_funny_count, any_value(reviews_stars_count) AS reviews_stars_count
  FROM fact_users f JOIN dim_time t USING (date_id) GROUP BY user_id),
named_businesses AS (
  SELECT l.business_id, l.business_name, l.location_id, {_key("l.business_id")} AS hours_id
  FROM locations l WHERE l.business_name IS NOT NULL),
fact_business AS (
  SELECT b.business_id, c.category_id, k.checkin_id, b.hours_id,
         CAST(coalesce(t.tip_compliments_count, 0) AS BIGINT) AS tip_compliments_count,
         b.business_name, b.location_id, r.review_id, r.user_id,
         brt.reviews_useful_count, brt.reviews_cool_count, brt.reviews_funny_count, brt.reviews_stars_count
  FROM named_businesses b
  JOIN dim_category c USING (business_id)
  JOIN dim_checkin k USING (business_id)
  JOIN business_tip_totals t USING (business_id)
  JOIN business_review_totals brt USING (business_id)
  JOIN clean r ON r.review_id = brt.review_id),
business_summary AS (
  SELECT business_id, any_value(business_name) AS business_name, any_value(location_id) AS location_id,
         any_value(reviews_useful_count) AS reviews_useful_count, any_value(reviews_cool_count) AS reviews_cool_count,
         any_value(reviews_funny_count) AS reviews_funny_count, any_value(reviews_stars_count) AS reviews_stars_count,
         any_value(tip_compliments_count) AS tip_compliments_count,
         count(DISTINCT category_id) AS n_categories, count(DISTINCT checkin_id) AS n_checkin_days,
         count(DISTINCT review_id) AS n_reviews
  FROM fact_business GROUP BY business_id)
"""


def _with(body: str, more: str = "") -> str:
    return f"WITH {WAREHOUSE_CTES}{more}\n{body}"


def _table(name: str) -> str:
    return _with(f"SELECT * FROM {name}")


def _counts(names: list[str]) -> str:
    return _with(
        " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in names)
    )


# ---------------------------------------------------------------- sources

READ_TIP_CSV = "SELECT text, date, compliment_count, business_id, user_id FROM tip"
READ_BUSINESS_JSON = "SELECT * FROM business"
READ_CHECKIN_JSON = "SELECT business_id, date FROM checkin"
READ_REVIEW_JDBC_PARTITIONED = "SELECT * FROM review"
READ_REVIEWER_JDBC = "SELECT * FROM reviewer"
READ_ELITE_JDBC = "SELECT user_id, year FROM elite"

SOURCE_QUALITY_REPORT = f"""
WITH
kb AS (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL),
ku AS (SELECT DISTINCT user_id FROM reviewer WHERE user_id IS NOT NULL)
SELECT 'business' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT business_id) AS BIGINT) AS repeated_ids,
       CAST(sum(CASE WHEN {" + ".join(_missing(c) for c in _COLUMNS["business"])} > 0 THEN 1 ELSE 0 END) AS BIGINT) AS null_rows,
       CAST(NULL AS BIGINT) AS unknown_business, CAST(NULL AS BIGINT) AS unknown_user
FROM business
UNION ALL
SELECT 'checkin', count(*), NULL,
       sum(CASE WHEN business_id IS NULL OR date IS NULL THEN 1 ELSE 0 END),
       (SELECT count(*) FROM checkin c WHERE c.business_id IS NOT NULL AND c.business_id NOT IN (SELECT business_id FROM kb)),
       NULL
FROM checkin
UNION ALL
SELECT 'tip', count(*), NULL,
       sum(CASE WHEN text IS NULL OR date IS NULL OR compliment_count IS NULL OR business_id IS NULL
                     OR user_id IS NULL THEN 1 ELSE 0 END),
       (SELECT count(*) FROM tip c WHERE c.business_id IS NOT NULL AND c.business_id NOT IN (SELECT business_id FROM kb)),
       (SELECT count(*) FROM tip c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM ku))
FROM tip
UNION ALL
SELECT 'review', count(*), count(*) - count(DISTINCT review_id),
       sum(CASE WHEN {" + ".join(_missing(c) for c in _COLUMNS["review"])} > 0 THEN 1 ELSE 0 END),
       (SELECT count(*) FROM review c WHERE c.business_id IS NOT NULL AND c.business_id NOT IN (SELECT business_id FROM kb)),
       (SELECT count(*) FROM review c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM ku))
FROM review
UNION ALL
SELECT 'reviewer', count(*), count(*) - count(DISTINCT user_id),
       sum(CASE WHEN {" + ".join(_missing(c) for c in _COLUMNS["reviewer"])} > 0 THEN 1 ELSE 0 END),
       NULL, NULL
FROM reviewer
UNION ALL
SELECT 'elite', count(*), NULL,
       sum(CASE WHEN user_id IS NULL OR year IS NULL THEN 1 ELSE 0 END),
       NULL,
       (SELECT count(*) FROM elite c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM ku))
FROM elite
"""

# --------------------------------------------------------- cleaned sources

DEDUP_REVIEWS_BY_ID = _table("reviews_u")
DEDUP_BUSINESSES_BY_ID = _table("businesses_u")
DEDUP_REVIEWERS_BY_ID = _table("reviewers_u")
CLEAN_REVIEWS = _table("clean")

# -------------------------------------------------------------- dimensions

DIM_CATEGORY = _table("dim_category")
DIM_CHECKIN = _table("dim_checkin")
DIM_HOURS = _table("dim_hours")
UNPIVOT_HOURS = _table("unpivot_hours")
DIM_LOCATION = _table("dim_location")
DIM_TIP = _table("dim_tip")
BUSINESS_TIP_TOTALS = _table("business_tip_totals")
DIM_REVIEW = _table("dim_review")
REVIEW_BUS = _table("review_bus")
DIM_ELITE = _table("dim_elite")
DIM_TIME = _table("dim_time")
BUSINESS_REVIEW_TOTALS = _table("business_review_totals")
USER_REVIEW_TOTALS = _table("user_review_totals")
FACT_USERS = _table("fact_users")
FACT_BUSINESS = _table("fact_business")
USER_SUMMARY = _table("user_summary")
BUSINESS_SUMMARY = _table("business_summary")

USER_MART_COUNTS = _counts(["dim_elite", "dim_time", "dim_review", "user_summary", "fact_users"])
BUSINESS_MART_COUNTS = _counts(
    ["dim_category", "dim_checkin", "dim_hours", "dim_location", "dim_tip", "dim_review", "review_bus",
     "business_summary", "fact_business"]
)
WAREHOUSE_COUNTS = _counts(
    ["dim_category", "dim_checkin", "dim_hours", "dim_location", "dim_tip", "dim_review", "dim_elite", "dim_time",
     "review_bus", "business_summary", "user_summary", "fact_users", "fact_business"]
)

# ------------------------------------------------------- reports, as titled

ELITE_YEARS = _with("""
SELECT user_id, name, fans, n_elite_years AS elite_years FROM user_summary
ORDER BY fans DESC, elite_years DESC, user_id, name""")

TOP_REVIEWERS = _with("""
SELECT user_id, name, review_count FROM user_summary ORDER BY review_count DESC, user_id, name""")

SIGNUPS_BY_DATE = _with("""
SELECT member_since, count(*) AS users FROM user_summary GROUP BY member_since ORDER BY users DESC, member_since""")

SIGNUPS_BY_WEEKDAY = _with("""
SELECT dayname(member_since) AS day_of_week, count(*) AS users FROM user_summary
GROUP BY day_of_week ORDER BY users DESC, day_of_week""")

LATEST_REVIEW = _with("""
SELECT user_id, review_id, latest_review_date, average_stars FROM (
  SELECT f.user_id, f.review_id, r.date AS latest_review_date, f.average_stars,
         row_number() OVER (PARTITION BY f.user_id ORDER BY r.date DESC NULLS LAST, f.review_id) AS rn
  FROM (SELECT DISTINCT user_id, review_id, average_stars FROM fact_users) f
  JOIN dim_review r ON f.review_id = r.review_id)
WHERE rn = 1
ORDER BY average_stars DESC, user_id, review_id, latest_review_date""")


def _top_per_area(area: str, measure: str, k: int, name: str) -> str:
    return _with(f"""
SELECT {area}, business_id, business_name, {name}, rank FROM (
  SELECT l.{area}, s.business_id, s.business_name, s.{measure} AS {name},
         CAST(row_number() OVER (PARTITION BY l.{area} ORDER BY s.{measure} DESC, s.business_id) AS INTEGER) AS rank
  FROM business_summary s JOIN dim_location l ON s.location_id = l.location_id)
WHERE rank <= {k}""")


TOP_STARS_PER_CITY = _top_per_area("city", "reviews_stars_count", 100, "reviews_stars_count")
TOP_USEFUL_PER_STATE = _top_per_area("state", "reviews_useful_count", 100, "reviews_useful_count")
MOST_VISITED_PER_CITY = _top_per_area("city", "n_checkin_days", 10, "visit_days")

CATEGORY_TOTALS = _with("""
SELECT c.category, CAST(sum(s.reviews_stars_count) AS BIGINT) AS stars,
       CAST(sum(s.reviews_useful_count) AS BIGINT) AS useful,
       CAST(sum(s.tip_compliments_count) AS BIGINT) AS compliments, 0 AS grouping_level
FROM business_summary s JOIN dim_category c ON s.business_id = c.business_id
GROUP BY c.category
UNION ALL
SELECT NULL, CAST(sum(reviews_stars_count) AS BIGINT), CAST(sum(reviews_useful_count) AS BIGINT),
       CAST(sum(tip_compliments_count) AS BIGINT), 1
FROM business_summary HAVING count(*) > 0""")

MOST_VISITED = _with("""
SELECT business_id, business_name, n_checkin_days AS visit_days FROM business_summary
ORDER BY visit_days DESC, business_id LIMIT 10""")

MOST_TIPPED = _with("""
SELECT s.business_id, s.business_name, count(*) AS tips, CAST(coalesce(s.tip_compliments_count, 0) AS BIGINT) AS compliments
FROM business_summary s JOIN dim_tip t ON s.business_id = t.business_id
GROUP BY s.business_id, s.business_name, s.tip_compliments_count
ORDER BY tips DESC, compliments DESC, s.business_id LIMIT 100""")

# ---------------------------------------------- streams and incremental jobs

REVIEW_TOTALS_STREAM = _with("""
SELECT business_id, count(*) AS reviews, CAST(sum(stars) AS BIGINT) AS stars, CAST(sum(useful) AS BIGINT) AS useful,
       CAST(sum(funny) AS BIGINT) AS funny, CAST(sum(cool) AS BIGINT) AS cool
FROM clean GROUP BY business_id""")

INCREMENTAL_BUSINESS_TOTALS = REVIEW_TOTALS_STREAM

CHECKIN_DAYS_STREAM = _with("""
SELECT business_id, count(*) AS visit_days, min(date) AS first_day, max(date) AS last_day
FROM dim_checkin GROUP BY business_id""")

TIP_COMPLIMENTS_STREAM = _with("""
SELECT t.business_id, count(*) AS tips, any_value(b.tip_compliments_count) AS compliments
FROM dim_tip t JOIN business_tip_totals b ON t.business_id = b.business_id GROUP BY t.business_id""")

UPSERT_DIM_REVIEW = DIM_REVIEW

APPROX_BUSIEST_BUSINESSES = _with("""
SELECT business_id, count(*) AS reviews FROM reviews_u WHERE business_id IS NOT NULL GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reviews_u)""")

# ------------------------------------------------------------------ trends

REVIEWS_PER_YEAR = _with("""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS reviews, CAST(sum(stars) AS BIGINT) AS stars,
       avg(stars) AS average_stars, CAST(sum(useful) AS BIGINT) AS useful
FROM clean GROUP BY year(date) ORDER BY year""")

CATEGORY_OPEN_DAYS = _with("""
SELECT category, day, businesses, open_businesses, open_businesses / businesses AS open_share
FROM (
  SELECT c.category, h.day, count(*) AS businesses,
         count(*) FILTER (regexp_full_match(h.hour, '\\s*[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}\\s*')
                          AND regexp_replace(h.hour, '[\\s0:-]', '', 'g') <> '') AS open_businesses
  FROM dim_category c JOIN unpivot_hours h USING (business_id) GROUP BY c.category, h.day)""")

REVIEWER_ACTIVITY_BY_YEAR = _with("""
SELECT user_id, CAST(year AS INTEGER) AS year, coalesce(reviews, 0) AS reviews, coalesce(elite, false) AS elite
FROM (SELECT user_id, year(date) AS year, count(*) AS reviews FROM reviews_u
      WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT DISTINCT user_id, year, true AS elite FROM elite WHERE year IS NOT NULL) USING (user_id, year)""")

LATE_REVIEW_REPORT = _with("""
SELECT months_late, count(*) AS reviews,
       CAST(sum(count(*)) OVER (ORDER BY months_late) AS DOUBLE) / sum(count(*)) OVER () AS share_kept
FROM (
  SELECT CASE WHEN newest > date THEN CAST(ceil((newest - date) / 30.0) AS INTEGER) ELSE 0 END AS months_late
  FROM (
    SELECT date, max(date) OVER (PARTITION BY business_id ORDER BY arrived_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest
    FROM reviews_u JOIN (SELECT review_id, min(arrived_at) AS arrived_at FROM review_arrival
                         WHERE arrived_at IS NOT NULL GROUP BY review_id) USING (review_id)
    WHERE business_id IS NOT NULL AND date IS NOT NULL))
GROUP BY months_late""")

BUSINESS_LOCATION_LINK = _with("""
SELECT b.business_id, b.name AS business_name, l.location_id
FROM businesses_u b JOIN dim_location l
  ON b.address IS NOT DISTINCT FROM l.location AND b.city IS NOT DISTINCT FROM l.city
 AND b.state IS NOT DISTINCT FROM l.state AND b.postal_code IS NOT DISTINCT FROM l.postal_code
 AND b.latitude IS NOT DISTINCT FROM l.latitude AND b.longitude IS NOT DISTINCT FROM l.longitude""")

USER_ELITE_LINK = _with("""
SELECT DISTINCT e.user_id, e.year, d.elite_id FROM elite e JOIN dim_elite d USING (year)""")

CHECKIN_HOURS = f"""
WITH items AS (
  SELECT business_id, unnest(string_split(date, ',')) AS item
  FROM checkin WHERE date IS NOT NULL AND business_id IS NOT NULL),
parsed AS (
  SELECT business_id, {_date_prefix("item")} AS day,
         regexp_extract(item, '^\\s*\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}\\s+(\\d{{1,2}}):\\d{{2}}(:\\d{{2}})?\\s*$', 1) AS hour_text
  FROM items),
triples AS (
  SELECT DISTINCT business_id, day, CAST(hour_text AS INTEGER) AS hour
  FROM parsed WHERE day IS NOT NULL AND hour_text <> '' AND CAST(hour_text AS INTEGER) BETWEEN 0 AND 23)
SELECT hour, count(*) AS visit_hours FROM triples GROUP BY hour ORDER BY hour"""

# ------------------------------------------------- businesses over time and space

CATEGORY_REVIEW_WORDS = _with("""
SELECT category, word, count(*) AS reviews, avg(stars) AS average_stars
FROM (SELECT DISTINCT review_id, business_id, stars, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{M}]+')) AS word FROM clean)
JOIN dim_category USING (business_id) GROUP BY ALL""")

FACT_BUSINESS_MONTH = _with(f"""
SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(reviews) AS BIGINT) AS reviews, avg(stars) AS average_stars,
       CAST(sum(useful) AS BIGINT) AS useful, CAST(sum(tips) AS BIGINT) AS tips, CAST(sum(compliments) AS BIGINT) AS compliments,
       CAST(sum(days) AS BIGINT) AS checkin_days
FROM (
  SELECT business_id, date, 1 AS reviews, stars, useful, 0 AS tips, 0 AS compliments, 0 AS days FROM clean
  UNION ALL SELECT business_id, date, 0, NULL, 0, 1, coalesce({_whole("compliment_count")}, 0), 0 FROM dim_tip WHERE date IS NOT NULL
  UNION ALL SELECT business_id, date, 0, NULL, 0, 0, 0, 1 FROM dim_checkin)
GROUP BY ALL""")

RATING_AT_TIP = _with("""
SELECT tip_id, t.business_id, t.date, count(review_id) AS reviews, avg(stars) AS average_stars
FROM dim_tip t LEFT JOIN clean c ON c.business_id = t.business_id AND c.date < t.date
WHERE t.date IS NOT NULL GROUP BY ALL""")

REVIEW_BURSTS = _with("""
SELECT m.business_id, m.month, m.reviews, count(b.review_id) / 12 AS expected, m.average_stars, avg(b.stars) AS stars_before
FROM (SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, avg(stars) AS average_stars
      FROM clean GROUP BY ALL) m
JOIN (SELECT business_id, min(date) AS first FROM clean GROUP BY ALL) f ON f.business_id = m.business_id AND f.first < m.month - INTERVAL 11 MONTH
LEFT JOIN clean b ON b.business_id = m.business_id AND b.date < m.month AND b.date >= m.month - INTERVAL 12 MONTH
GROUP BY ALL HAVING m.reviews > count(b.review_id) / 12 + 3 * sqrt(count(b.review_id) / 12 + 1)""")

_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""
_LOCATED = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

NEARBY_COMPETITORS = _with(f"""
SELECT a.business_id, count(b.business_id) AS competitors, a.average_stars,
       CASE WHEN a.average_stars IS NOT NULL THEN count(*) FILTER (b.average_stars > a.average_stars) END AS better_rated
FROM rated a LEFT JOIN rated b ON a.business_id <> b.business_id AND {_KM} <= 1 AND list_has_any(a.categories, b.categories)
GROUP BY a.business_id, a.average_stars""", f""",
rated AS (
  SELECT business_id, latitude, longitude, string_split(categories, ', ') AS categories, average_stars
  FROM businesses_u LEFT JOIN (SELECT business_id, avg(stars) AS average_stars FROM clean GROUP BY ALL) USING (business_id) WHERE {_LOCATED})""")

MART_GAPS = _with(f"""
SELECT 'business' AS mart, business_id AS entity_id, unnest(list_filter([
  CASE WHEN name IS NULL THEN 'name' END,
  CASE WHEN business_id NOT IN (SELECT business_id FROM dim_category) THEN 'category' END,
  CASE WHEN business_id NOT IN (SELECT business_id FROM dim_checkin) THEN 'checkin' END,
  CASE WHEN business_id NOT IN (SELECT business_id FROM dim_tip) THEN 'tip' END,
  CASE WHEN business_id NOT IN (SELECT business_id FROM clean) THEN 'review' END], lambda x: x IS NOT NULL)) AS missing
FROM businesses_u
UNION ALL
SELECT 'user', user_id, unnest(list_filter([
  CASE WHEN {" OR ".join(f"{_missing(c)} = 1" for c in _COLUMNS["reviewer"][1:])} THEN 'attributes' END,
  CASE WHEN user_id NOT IN (SELECT user_id FROM reviews_u WHERE user_id IS NOT NULL GROUP BY user_id
                            HAVING count(useful) > 0 AND count(cool) > 0 AND count(funny) > 0 AND count(stars) > 0) THEN 'review' END,
  CASE WHEN user_id NOT IN (SELECT user_id FROM elite WHERE year IS NOT NULL) THEN 'elite' END], lambda x: x IS NOT NULL))
FROM reviewers_u""")

REVIEWER_RETENTION = _with("""
SELECT first_year, year - first_year AS years_later, new_users, count(*) AS active_users, count(*) / new_users AS active_share
FROM active JOIN started USING (user_id) JOIN (SELECT first_year, count(*) AS new_users FROM started GROUP BY ALL) USING (first_year)
GROUP BY first_year, year, new_users""", """,
active AS (SELECT DISTINCT user_id, CAST(year(date) AS INTEGER) AS year FROM reviews_u WHERE user_id IS NOT NULL AND date IS NOT NULL),
started AS (SELECT user_id, min(year) AS first_year FROM active GROUP BY ALL)""")

# Statement per query name.
REFERENCE_SQL = {
    "category_review_words": CATEGORY_REVIEW_WORDS,
    "fact_business_month": FACT_BUSINESS_MONTH,
    "rating_at_tip": RATING_AT_TIP,
    "review_bursts": REVIEW_BURSTS,
    "nearby_competitors": NEARBY_COMPETITORS,
    "mart_gaps": MART_GAPS,
    "reviewer_retention": REVIEWER_RETENTION,
    "read_tip_csv": READ_TIP_CSV,
    "read_business_json": READ_BUSINESS_JSON,
    "read_checkin_json": READ_CHECKIN_JSON,
    "source_quality_report": SOURCE_QUALITY_REPORT,
    "dedup_reviews_by_id": DEDUP_REVIEWS_BY_ID,
    "dedup_businesses_by_id": DEDUP_BUSINESSES_BY_ID,
    "dedup_reviewers_by_id": DEDUP_REVIEWERS_BY_ID,
    "clean_reviews": CLEAN_REVIEWS,
    "dim_category": DIM_CATEGORY,
    "dim_checkin": DIM_CHECKIN,
    "dim_hours": DIM_HOURS,
    "unpivot_hours": UNPIVOT_HOURS,
    "dim_location": DIM_LOCATION,
    "dim_tip": DIM_TIP,
    "business_tip_totals": BUSINESS_TIP_TOTALS,
    "dim_review": DIM_REVIEW,
    "review_bus": REVIEW_BUS,
    "dim_elite": DIM_ELITE,
    "dim_time": DIM_TIME,
    "business_review_totals": BUSINESS_REVIEW_TOTALS,
    "user_review_totals": USER_REVIEW_TOTALS,
    "fact_users": FACT_USERS,
    "fact_business": FACT_BUSINESS,
    "user_summary": USER_SUMMARY,
    "business_summary": BUSINESS_SUMMARY,
    "build_user_mart": USER_MART_COUNTS,
    "build_business_mart": BUSINESS_MART_COUNTS,
    "warehouse_full_refresh": WAREHOUSE_COUNTS,
    "warehouse_rerun_after_stop": WAREHOUSE_COUNTS,
    "warehouse_delta_load": WAREHOUSE_COUNTS,
    "elite_years": ELITE_YEARS,
    "top_reviewers": TOP_REVIEWERS,
    "signups_by_date": SIGNUPS_BY_DATE,
    "signups_by_weekday": SIGNUPS_BY_WEEKDAY,
    "latest_review": LATEST_REVIEW,
    "top_stars_per_city": TOP_STARS_PER_CITY,
    "top_useful_per_state": TOP_USEFUL_PER_STATE,
    "category_totals": CATEGORY_TOTALS,
    "most_visited": MOST_VISITED,
    "most_visited_per_city": MOST_VISITED_PER_CITY,
    "most_tipped": MOST_TIPPED,
    "review_totals_stream": REVIEW_TOTALS_STREAM,
    "checkin_days_stream": CHECKIN_DAYS_STREAM,
    "tip_compliments_stream": TIP_COMPLIMENTS_STREAM,
    "upsert_dim_review": UPSERT_DIM_REVIEW,
    "incremental_business_totals": INCREMENTAL_BUSINESS_TOTALS,
    "approx_busiest_businesses": APPROX_BUSIEST_BUSINESSES,
    "reviews_per_year": REVIEWS_PER_YEAR,
    "checkin_hours": CHECKIN_HOURS,
    "category_open_days": CATEGORY_OPEN_DAYS,
    "reviewer_activity_by_year": REVIEWER_ACTIVITY_BY_YEAR,
    "late_review_report": LATE_REVIEW_REPORT,
    "business_location_link": BUSINESS_LOCATION_LINK,
    "user_elite_link": USER_ELITE_LINK,
}
