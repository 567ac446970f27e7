"""Places near each other, duplicate listings and recommendations, against plain loops and their quality rule."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data
from reviewmart.operators.components import smallest_linked
from reviewmart.operators.nearby import nearby_pairs
from reviewmart.plans import jobs
from reviewmart.plans.dimensions import dim_category
from reviewmart.plans.places import duplicate_businesses, nearby_competitors


def km(a, b):
    lat_a, lat_b, lon = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(lon / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("crowd", [2000, 7])
def test_nearby_pairs_equal_all_pairs(spark, crowd):
    """Places around both poles, the date line and one crowded spot."""
    rnd = random.Random(2)
    centres = [(90.0, 0.0), (-90.0, 50.0), (10.0, 180.0), (10.0, -180.0), (0.0, 0.0), (48.2, 16.4)]
    places = [(90.0, -180.0), (90.0, 77.0), (48.2, 16.4), (48.2, 16.4)]
    for lat, lon in centres:
        near_pole = abs(lat) > 89
        for _ in range(25):
            places.append((max(-90.0, min(90.0, lat + rnd.uniform(-0.01, 0.01))), rnd.uniform(-180, 180) if near_pole else max(-180.0, min(180.0, lon + rnd.uniform(-0.01, 0.01)))))
    rows = [(i, *p, i % 2) for i, p in enumerate(places)]
    got = nearby_pairs(spark.createDataFrame(rows, "id int, latitude double, longitude double, kind int"), 1.0, ["kind"], crowd)
    want = {(a[0], b[0]) for a in rows for b in rows if a[3] == b[3] and km(a[1:3], b[1:3]) <= 1}
    assert Counter(map(tuple, got.select("a.id", F.col("b.id")).collect())) == Counter(want)


def test_competitors_without_location_category_or_rating(spark):
    rows = [("a", 1.0, 1.0, "x, y"), ("b", 1.0, 1.0, "y, x"), ("c", 1.0, 1.0, None), ("d", float("nan"), 1.0, "x"), ("e", 1.0, 181.0, "x"), ("f", 1.0, 1.0, "X")]
    businesses = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories string")
    clean = spark.createDataFrame([("a", 2), ("a", 3), ("c", 5)], "business_id string, stars int")
    got = sorted(map(tuple, nearby_competitors(businesses, dim_category(businesses), clean).collect()))
    assert got == [("a", 1, 2.5, 0), ("b", 1, None, None), ("c", 0, 5.0, 0), ("f", 0, None, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def places_by_loops(rows):
    named = [(i, n.strip().lower(), (lat, lon)) for i, n, lat, lon in rows if n and n.strip() and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180]
    parent = {r[0]: r[0] for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, a, at) in enumerate(named):
        for j, b, to in named[:x]:
            if abs(at[0] - to[0]) < 0.01 and km(at, to) <= 0.1 and (a == b or min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2):
                low, high = sorted([root(i), root(j)])
                parent[high] = low
    sizes = Counter(map(root, parent))
    return {(i, root(i), sizes[root(i)]) for i in parent}


def test_duplicate_businesses_equal_all_pairs(spark):
    given = jobs.builder(spark, data("sf0.001")).businesses.select("business_id", "name", "latitude", "longitude")
    # Made-up listings along a street, each 90 m from the next, so that the ends are linked only in steps.
    street = [(f"s{i:02}", " Green Garden " if i % 2 else "green gardens", 5.0 + i * 0.0008, 5.0) for i in range(30)]
    odd = [("t1", "Shop", 5.0, 5.0), ("t2", "Shops", 5.0, 5.0), ("t3", "SHOP", 5.0, 5.0), ("t4", None, 5.0, 5.0), ("t5", " ", 5.0, 5.0), ("t6", "Shop", None, 5.0)]
    businesses = given.unionAll(spark.createDataFrame(street + odd, given.schema))
    got = set(map(tuple, duplicate_businesses(businesses).collect()))
    assert got == places_by_loops([tuple(r) for r in businesses.collect()])
    assert ("s29", "s00", 30) in got and ("t3", "t1", 2) in got


def test_smallest_linked_over_long_chains(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame([(a, b) for a, b in zip(order[:150], order[1:150])] + [(7000, 7000), (7001, 7002)], "a long, b long")
    got = dict(map(tuple, smallest_linked(links).collect()))
    assert got == {i: min(order[:150]) for i in order[:150]} | {7000: 7000, 7001: 7001, 7002: 7001}
