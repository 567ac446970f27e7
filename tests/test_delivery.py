"""Later deliveries against a full refresh over everything delivered."""

import pytest
from pyspark.sql import functions as F

from conftest import data
from reviewmart.plans import delivery, warehouse
from reviewmart.plans.delivery import load_delivery
from reviewmart.plans.warehouse import WAREHOUSE_TABLES, MartBuilder, build_tables, open_latest, published_counts, published_tables
from reviewmart.sources.catalog import Sources, read_sources
from reviewmart.sources.schemas import SOURCE_SCHEMAS

TABLES = [*WAREHOUSE_TABLES, "business_location_link", "user_elite_link", "fact_business_month"]


def part(sources, low, high):
    """The rows of each source whose hash falls into a range of 0 to 99."""
    cut = lambda df: df.where(F.pmod(F.xxhash64(*[c for c in df.columns if c != "hours"]), F.lit(100)).between(low, high - 1))
    return Sources(**{n: cut(sources.table(n)) for n in SOURCE_SCHEMAS})


def assert_full_refresh(spark, root, sources):
    built, stored = MartBuilder(sources), open_latest(spark, root)
    counts = dict(map(tuple, published_counts(spark, root).collect()))
    assert set(counts) == set(TABLES)
    for name in TABLES:
        want, got = built.table(name).persist(), stored.table(name).persist()
        assert want.columns == got.columns
        assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0, name
        assert counts[name] == got.count(), name


def test_deliveries_equal_a_full_refresh(spark, tmp_path):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("odd"))
    build_tables(spark, part(sources, 0, 60), root, TABLES)
    # The second delivery repeats a part of the first.
    load_delivery(spark, part(sources, 60, 95), root)
    load_delivery(spark, part(sources, 85, 100), root, most_segments=2)
    assert_full_refresh(spark, root, sources)
    assert {len(r["segments"]) for r in published_tables(spark, root).collect()} == {1}, "many segments are written whole"


def test_same_delivery_again_changes_nothing(spark, tmp_path):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("sf0.001"))
    build_tables(spark, sources, root, TABLES)
    before = {r["table_name"]: (r["row_count"], r["segments"]) for r in published_tables(spark, root).collect()}
    load_delivery(spark, part(sources, 0, 50), root)
    assert {r["table_name"]: (r["row_count"], r["segments"]) for r in published_tables(spark, root).collect()} == before


def test_failed_load_leaves_the_published_warehouse(spark, tmp_path, monkeypatch):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("sf0.001"))
    build_tables(spark, part(sources, 0, 50), root, TABLES)
    before = sorted(map(tuple, published_tables(spark, root).collect()))
    with monkeypatch.context() as patch:
        patch.setattr(delivery.DeliveryLoad, "check", lambda self: warehouse.fail_on(["stopped"]))
        with pytest.raises(warehouse.WarehouseCheckError):
            load_delivery(spark, part(sources, 50, 100), root)
    assert sorted(map(tuple, published_tables(spark, root).collect())) == before
    load_delivery(spark, part(sources, 50, 100), root)
    assert_full_refresh(spark, root, sources)


def test_tables_of_different_builds_take_no_delivery(spark, tmp_path):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("sf0.001"))
    build_tables(spark, sources, root, TABLES)
    build_tables(spark, sources, root, ["dim_time"])
    with pytest.raises(ValueError):
        load_delivery(spark, sources, root)


def test_partial_build_must_fit_the_published_tables(spark, tmp_path):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("sf0.001"))
    build_tables(spark, sources, root, TABLES)
    fewer = Sources(**{n: sources.table(n).limit(0) if n == "reviewer" else sources.table(n) for n in SOURCE_SCHEMAS})
    with pytest.raises(warehouse.WarehouseCheckError):
        build_tables(spark, fewer, root, ["dim_time"])
    assert open_latest(spark, root).dim_time.count() > 0
