"""Results do not depend on how many partitions the shuffles use."""

import pytest

from conftest import data
from reviewmart.plans import jobs


@pytest.mark.parametrize("name", ["dedup_reviews_by_id", "dim_checkin", "business_summary", "fact_users", "latest_review"])
def test_same_rows_with_other_shuffle_partitions(spark, name):
    folder = data("odd")
    before = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
