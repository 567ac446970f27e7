"""Loading a later delivery into the published warehouse.

A delivery brings more rows of the six sources: new records, repeats, better or worse copies of known ones.
Its work follows the delivery, not the warehouse:

1. Delivered reviews, businesses and reviewers are merged with the stored copies of the same ids.  The
   most complete copy wins whatever the order of arrival; only rows that differ from the stored ones go on.
2. Dimensions get the rows of these records.
3. Summaries and facts are built anew for the businesses and users that any change touches, from all of
   their stored and new records, since every row of theirs repeats their totals.

All of this is written to a new run as further segments of the tables, with the keys whose earlier rows they
replace, and published together.  A load that fails leaves the published warehouse as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators.dedup import keep_most_complete
from reviewmart.plans import dimensions
from reviewmart.plans.warehouse import (
    BUILT_FROM,
    FOREIGN_KEYS,
    PAIRED,
    REPLACED_BY,
    RESOLVED_KEYS,
    STAGE,
    TABLE_KEYS,
    WAREHOUSE_TABLES,
    MartBuilder,
    duplicate_keys,
    fact_keys,
    fail_on,
    open_latest,
    orphan_keys,
    publish,
    published_keys,
    published_tables,
    read_segments,
    run_together,
)
from reviewmart.session import new_run_id
from reviewmart.sources.catalog import Sources

# The unique sources and their ids.
UNIQUE = {"businesses": ("business", "business_id"), "reviews": ("review", "review_id"), "reviewers": ("reviewer", "user_id")}

# Per mart: its summary and fact, the id of its entities, and what its base is built from.
MARTS = [
    (["business_summary", "fact_business", "fact_business_month"], "touched_businesses", ["businesses", "reviews", "dim_category", "dim_checkin", "dim_tip"]),
    (["user_summary", "fact_users"], "touched_users", ["reviewers", "reviews", "elite_link"]),
]


def distinct_keys(key: str, *sides: DataFrame) -> DataFrame:
    """The non-NULL values of ``key`` in any of the tables."""
    return reduce(DataFrame.unionAll, [side.select(key) for side in sides]).where(F.col(key).isNotNull()).distinct()


class DeliveryLoad:
    """One load: the published tables, the new run and what has been written to it."""

    def __init__(self, spark: SparkSession, delivery: Sources, root: str):
        self.spark, self.delivery, self.root = spark, delivery, root.rstrip("/")
        self.old = open_latest(spark, root)
        published = published_tables(spark, root).collect()  # one row per table
        self.segments = {r["table_name"]: r["segments"] for r in published}
        self.counts = {r["table_name"]: r["row_count"] for r in published}
        needed = [*WAREHOUSE_TABLES, *[f"{STAGE}/{s}" for s in (*UNIQUE, "elite_link")]]
        if {r["run_id"] for r in published if r["table_name"] in needed} != {max(r["run_id"] for r in published)} or not set(needed) <= set(self.segments):
            raise ValueError("a delivery needs a warehouse whose tables were all published together; run a full refresh first")
        self.keys = published_keys(spark, root)
        self.tables = [n for n in TABLE_KEYS if n in self.segments]
        self.run_id = new_run_id()
        self.run_path = f"{self.root}/runs/{self.run_id}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a new segment of a table, or a set of replaced keys, and read it back."""
        rows.write.mode("errorifexists").parquet(f"{self.run_path}/{name}")
        return self.spark.read.parquet(f"{self.run_path}/{name}")

    def now(self, name: str) -> DataFrame:
        """A table as it will be, once its new segment is written."""
        return read_segments(self.spark, self.root, name, [*self.segments[name], self.run_id])

    def merge_sources(self) -> None:
        """Store the winning copies that differ from the stored ones, and every key that they touch."""

        def merge(name: str) -> tuple[DataFrame, DataFrame]:
            source, key = UNIQUE[name]
            delivered = self.delivery.table(source)
            stored = self.old.table(f"{STAGE}/{name}").join(delivered.select(key), key, "left_semi").select(delivered.columns)
            best = keep_most_complete(stored.unionByName(delivered), key)
            changed = self.write(f"{STAGE}/{name}", best.subtract(stored))
            return changed, stored.join(changed.select(key), key, "left_semi")

        def add(name: str, rows: DataFrame, key: list[str]) -> DataFrame:
            return self.write(name, rows.join(self.old.table(name).select(key), key, "left_anti").select(rows.columns))

        # Each changed row, and the row it replaces, if any.
        (business, business_before), (review, review_before), (reviewer, reviewer_before), days, tips, years = run_together([
            *[lambda n=n: merge(n) for n in UNIQUE],
            lambda: add("dim_checkin", dimensions.dim_checkin(self.delivery.checkin, self.keys), ["checkin_id"]),
            lambda: add("dim_tip", dimensions.dim_tip(self.delivery.tip, self.keys), ["tip_id"]),
            lambda: add(f"{STAGE}/elite_link", dimensions.elite_link(self.delivery.elite), ["user_id", "year"]),
        ])
        places = [dimensions.business_location_link(b, self.keys) for b in (business, business_before)]
        keys = {
            "changed_businesses": [business],
            "changed_reviews": [review],
            "changed_reviewers": [reviewer],
            "changed_locations": places,
            "changed_signups": [reviewer, reviewer_before],
            "touched_businesses": [business, review, review_before, days, tips],
            "touched_users": [reviewer, review, review_before, years],
        }
        columns = {"changed_reviews": "review_id", "changed_reviewers": "user_id", "touched_users": "user_id", "changed_locations": "location_id", "changed_signups": "member_since"}
        run_together([lambda k=k, s=s: self.write(f"_replaced/{k}", distinct_keys(columns.get(k, "business_id"), *s)) for k, s in keys.items()])

    def replaced(self, keys: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_path}/_replaced/{keys}")

    def update_dimensions(self) -> None:
        """Dimension rows of changed records; shared locations and sign-up days are derived from all who share them."""
        changed = {n: self.spark.read.parquet(f"{self.run_path}/{STAGE}/{n}") for n in (*UNIQUE, "elite_link")}
        places = dimensions.business_location_link(self.now(f"{STAGE}/businesses"), self.keys).join(self.replaced("changed_locations"), "location_id", "left_semi")
        residents = self.now(f"{STAGE}/businesses").join(places.select("business_id"), "business_id", "left_semi")
        signups = self.now(f"{STAGE}/reviewers").join(self.replaced("changed_signups"), "member_since", "left_semi")
        years = dimensions.dim_elite(self.delivery.elite, self.keys)
        new = {
            "dim_category": dimensions.dim_category(changed["businesses"], self.keys),
            "dim_hours": dimensions.dim_hours(changed["businesses"], self.keys),
            "dim_location": dimensions.dim_location(residents, self.keys),
            "dim_review": dimensions.dim_review(changed["reviews"]),
            "review_bus": dimensions.review_bus(changed["reviews"]),
            "dim_time": dimensions.dim_time(signups, self.keys),
            "dim_elite": years.join(self.old.dim_elite, "elite_id", "left_anti").select(years.columns),
            "business_location_link": dimensions.business_location_link(changed["businesses"], self.keys),
            "user_elite_link": dimensions.user_elite_link(changed["elite_link"], self.keys),
        }
        run_together([lambda n=n, df=df: self.write(n, df) for n, df in new.items() if n in self.tables])

    def update_marts(self) -> None:
        """Summary and fact rows of touched businesses and users, from all of their records."""

        def rebuild(tables: list[str], touched: str, inputs: list[str]) -> None:
            entities, builder = self.replaced(touched), MartBuilder(self.delivery, self.keys)
            for name in inputs:
                stored = self.now(name if name in self.tables else f"{STAGE}/{name}")
                builder.use(name, stored.join(entities, entities.columns, "left_semi"))
            base = BUILT_FROM[tables[0]][-1]
            builder.use(base, self.write(f"{STAGE}/{base}", builder.table(base)))
            run_together([lambda n=n: self.write(n, builder.table(n)) for n in tables if n in self.tables])

        run_together([lambda m=m: rebuild(*m) for m in MARTS])

    def check(self) -> None:
        """Fail when a new key is not unique in its table, or a new fact key has no dimension row."""

        def new_rows(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{self.run_path}/{name}")

        keys_of = fact_keys(new_rows("fact_business"), *[self.now(d) for d in PAIRED], new_rows)

        def repeated(name: str) -> str | None:
            keys = TABLE_KEYS[name]
            if name == "fact_business":
                # Category keys belong to one business each, and no other rows of the touched businesses stay.
                n = duplicate_keys(keys_of(name), keys)
                return f"{name}: {n} repeated values of {keys}" if n else None
            new = new_rows(name).select(keys)
            n = self.now(name).select(keys).join(new, keys, "left_semi").groupBy(keys).count().where("count > 1").count()
            return f"{name}: {n} repeated values of {keys}" if n else None

        def orphans(fact: str, column: str, dim: str) -> str | None:
            n = orphan_keys(keys_of(fact, column), column, self.now(dim))
            return f"{fact}.{column}: {n} values without a {dim} row" if n else None

        checks = [lambda n=n: repeated(n) for n in self.tables] + [lambda k=k: orphans(*k) for k in FOREIGN_KEYS]
        fail_on([p for p in run_together(checks) if p])

    def updated(self, name: str) -> tuple[str, int | None, list[str]]:
        """A table's line in the manifest; one that the delivery does not change keeps its segments."""
        same = self.spark.read.parquet(f"{self.run_path}/{name}").isEmpty()
        if same and (name not in REPLACED_BY or self.replaced(REPLACED_BY[name]).isEmpty()):
            return name, self.counts[name], self.segments[name]
        return name, None if name.startswith(STAGE) else self.now(name).count(), [*self.segments[name], self.run_id]


def load_delivery(spark: SparkSession, delivery: Sources, root: str, most_segments: int = 8) -> DataFrame:
    """Merge a delivery into the warehouse published below ``root``; return (table_name, row_count) of its tables.

    Afterwards every table holds the rows, keys included, of a full refresh over all sources delivered so far.  Loading a
    delivery again changes nothing.  A new natural key whose surrogate key is taken stops the load; a full refresh
    resolves that.  Tables with more than ``most_segments`` segments are then written whole.
    """
    load = DeliveryLoad(spark, delivery, root)
    load.merge_sources()
    load.update_dimensions()
    load.update_marts()
    load.check()
    staged = [f"{STAGE}/{s}" for s in (*UNIQUE, "elite_link")]
    lines = run_together([lambda n=n: load.updated(n) for n in [*load.tables, *staged]])
    lines += [(n, None, load.segments[n]) for n in [RESOLVED_KEYS] if n in load.segments]
    publish(spark, root, load.run_id, lines)
    if max(len(segments) for *_, segments in lines) > most_segments:
        compact(spark, root)
    return spark.createDataFrame([(name, n) for name, n, _ in lines if n is not None], "table_name string, row_count bigint")


def compact(spark: SparkSession, root: str) -> None:
    """Write each published table of several segments as one, and publish all tables together."""
    warehouse, run_id = open_latest(spark, root), new_run_id()

    def whole(name: str, n: int | None, segments: list[str]) -> tuple[str, int | None, list[str]]:
        if len(segments) > 1:
            warehouse.table(name).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/runs/{run_id}/{name}")
        return name, n, segments if len(segments) == 1 else [run_id]

    tables = published_tables(spark, root).select("table_name", "row_count", "segments").collect()  # one row per table
    publish(spark, root, run_id, run_together([lambda t=t: whole(*t) for t in tables]))
