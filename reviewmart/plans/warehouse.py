"""The warehouse: building it from the sources, storing, publishing and reopening it.

``MartBuilder`` wires the pure builders together lazily; nothing runs until a
table is written or a report is collected.  Sources are made unique on their
ids once and every table reuses that result.

Storage layout under a warehouse root::

    runs/<run_id>/<table>/             Parquet tables of one run
    runs/<run_id>/_stage/<source>/     unique sources that later deliveries are merged with
    runs/<run_id>/_replaced/<keys>/    keys whose earlier rows a delivery replaces
    published/run_id=<run_id>/         one-row-per-table manifest, written last

A run writes every table to its new folder and only then its manifest, so a
stopped or failed run never becomes visible and a rerun needs no cleanup.
Readers open the newest published run.  The manifest lists the runs (segments)
that make up a table: one after a refresh, more after deliveries were loaded
(:mod:`reviewmart.plans.delivery`).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.keys import KEYS, NATURAL_KEYS, DimensionKeys
from reviewmart.functions.nulls import any_missing
from reviewmart.plans import cleaning, dimensions, facts, monthly
from reviewmart.session import new_run_id, written
from reviewmart.sources.catalog import Sources

USER_MART_TABLES = ["dim_elite", "dim_time", "dim_review", "user_summary", "fact_users"]
BUSINESS_MART_TABLES = [
    "dim_category",
    "dim_checkin",
    "dim_hours",
    "dim_location",
    "dim_tip",
    "dim_review",
    "review_bus",
    "business_summary",
    "fact_business",
]
WAREHOUSE_TABLES = [
    "dim_category",
    "dim_checkin",
    "dim_hours",
    "dim_location",
    "dim_tip",
    "dim_review",
    "dim_elite",
    "dim_time",
    "review_bus",
    "business_summary",
    "user_summary",
    "fact_users",
    "fact_business",
]

# Primary key of every stored table; surrogate keys must be unique.
TABLE_KEYS = {
    "dim_category": ["category_id"],
    "dim_checkin": ["checkin_id"],
    "dim_hours": ["hours_id"],
    "dim_location": ["location_id"],
    "dim_tip": ["tip_id"],
    "dim_review": ["review_id"],
    "dim_elite": ["elite_id"],
    "dim_time": ["date_id"],
    "review_bus": ["review_id"],
    "business_summary": ["business_id"],
    "user_summary": ["user_id"],
    "fact_users": ["user_id", "review_id", "elite_id"],
    "fact_business": ["category_id", "checkin_id", "review_id"],
    "business_location_link": ["business_id"],
    "user_elite_link": ["user_id", "year"],
    "fact_business_month": ["business_id", "month"],
}

# Fact columns that must find their dimension row: (fact, column, dimension).
FOREIGN_KEYS = [
    ("fact_business", "category_id", "dim_category"),
    ("fact_business", "checkin_id", "dim_checkin"),
    ("fact_business", "hours_id", "dim_hours"),
    ("fact_business", "location_id", "dim_location"),
    ("fact_business", "review_id", "dim_review"),
    ("fact_users", "elite_id", "dim_elite"),
    ("fact_users", "date_id", "dim_time"),
    ("fact_users", "review_id", "dim_review"),
]


class MartBuilder:
    """Lazily built warehouse tables over one set of sources."""

    def __init__(self, sources: Sources, keys: DimensionKeys = KEYS):
        self.sources = sources
        self.keys = keys

    # Unique and cleaned sources.
    @cached_property
    def businesses(self) -> DataFrame:
        return cleaning.dedup_businesses(self.sources.business)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.dedup_reviews(self.sources.review)

    @cached_property
    def reviewers(self) -> DataFrame:
        return cleaning.dedup_reviewers(self.sources.reviewer)

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.reviews)

    # Dimensions.
    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.dim_category(self.businesses, self.keys)

    @cached_property
    def dim_checkin(self) -> DataFrame:
        return dimensions.dim_checkin(self.sources.checkin, self.keys)

    @cached_property
    def dim_hours(self) -> DataFrame:
        return dimensions.dim_hours(self.businesses, self.keys)

    @cached_property
    def unpivot_hours(self) -> DataFrame:
        return dimensions.unpivot_hours(self.businesses)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.businesses, self.keys)

    @cached_property
    def business_location_link(self) -> DataFrame:
        return dimensions.business_location_link(self.businesses, self.keys)

    @cached_property
    def dim_tip(self) -> DataFrame:
        return dimensions.dim_tip(self.sources.tip, self.keys)

    @cached_property
    def business_tip_totals(self) -> DataFrame:
        return dimensions.business_tip_totals(self.dim_tip)

    @cached_property
    def dim_review(self) -> DataFrame:
        return dimensions.dim_review(self.reviews)

    @cached_property
    def review_bus(self) -> DataFrame:
        return dimensions.review_bus(self.reviews)

    @cached_property
    def elite_link(self) -> DataFrame:
        return dimensions.elite_link(self.sources.elite)

    @cached_property
    def user_elite_link(self) -> DataFrame:
        return dimensions.user_elite_link(self.sources.elite, self.keys)

    @cached_property
    def dim_elite(self) -> DataFrame:
        return dimensions.dim_elite(self.sources.elite, self.keys)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.reviewers, self.keys)

    # Totals, summaries and facts.
    @cached_property
    def business_review_totals(self) -> DataFrame:
        return facts.business_review_totals(self.clean_reviews)

    @cached_property
    def user_review_totals(self) -> DataFrame:
        return facts.user_review_totals(self.reviews)

    @cached_property
    def user_base(self) -> DataFrame:
        return facts.user_base(self.reviewers, self.reviews, self.elite_link, self.keys)

    @cached_property
    def user_summary(self) -> DataFrame:
        return facts.user_summary(self.user_base)

    @cached_property
    def fact_users(self) -> DataFrame:
        return facts.fact_users(self.reviews, self.user_base, self.keys)

    @cached_property
    def business_base(self) -> DataFrame:
        return facts.business_base(
            self.businesses, self.dim_category, self.dim_checkin, self.dim_tip, self.clean_reviews, self.keys
        )

    @cached_property
    def business_summary(self) -> DataFrame:
        return facts.business_summary(self.business_base)

    @cached_property
    def fact_business(self) -> DataFrame:
        return facts.fact_business(self.clean_reviews, self.business_base)

    @cached_property
    def fact_business_month(self) -> DataFrame:
        return monthly.fact_business_month(self.clean_reviews, self.dim_tip, self.dim_checkin)

    def natural_keys(self, dimension: str) -> DataFrame:
        """Rows with the natural key's columns of every row of a dimension, before its surrogate key hides them."""
        rows = {
            "dim_hours": lambda: self.businesses,
            "dim_location": lambda: dimensions.locations(self.businesses),
            "dim_tip": lambda: self.sources.tip.where(~any_missing(self.sources.tip)),
        }
        return rows[dimension]() if dimension in rows else self.table(dimension)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (a stored copy) from now on.

        Tables derived later read the stored rows instead of recomputing
        them from the sources, which also cuts their lineage.
        """
        self.__dict__[name] = df


# Where a run keeps the rows that tables are built from.
STAGE = "_stage"
RESOLVED_KEYS = f"{STAGE}/resolved_keys"

# What each table is built from, stored first by a build.  The bases are the
# joined entities that a summary and its fact share.
BUILT_FROM = {
    "dim_category": ["businesses"],
    "dim_checkin": [],
    "dim_hours": ["businesses"],
    "dim_location": ["businesses"],
    "dim_tip": [],
    "dim_review": ["reviews"],
    "dim_elite": [],
    "dim_time": ["reviewers"],
    "review_bus": ["reviews"],
    "business_location_link": ["businesses"],
    "user_elite_link": ["elite_link"],
    "fact_business_month": ["reviews"],
    "business_summary": ["businesses", "reviews", "business_base"],
    "fact_business": ["businesses", "reviews", "business_base"],
    "user_summary": ["reviewers", "reviews", "elite_link", "user_base"],
    "fact_users": ["reviewers", "reviews", "elite_link", "user_base"],
}
BASES = ["business_base", "user_base"]

# The columns by which a later delivery replaces rows: the set of keys and the
# tables it applies to.  Tables not named here only gain rows.
REPLACED = {
    "changed_businesses": ["_stage/businesses", "dim_category", "dim_hours", "business_location_link"],
    "changed_reviews": ["_stage/reviews", "dim_review", "review_bus"],
    "changed_reviewers": ["_stage/reviewers"],
    "changed_locations": ["dim_location"],
    "changed_signups": ["dim_time"],
    "touched_businesses": ["business_summary", "fact_business", "fact_business_month"],
    "touched_users": ["user_summary", "fact_users"],
}
REPLACED_BY = {table: keys for keys, tables in REPLACED.items() for table in tables}


def build_waves(names: list[str]) -> list[list[str]]:
    """``names`` split into dimensions and links, then summaries and facts (order kept).

    A wave's tables depend only on earlier waves and on what is staged between them, so they are written at the same time.
    """
    late = [n for n in names if set(BUILT_FROM[n]) & set(BASES)]
    return [[n for n in names if n not in late], late]


def run_together(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark jobs from parallel threads; re-raise the first error.

    Spark schedules the jobs of different threads side by side, so small
    tables do not wait for each other.
    """
    if len(tasks) < 2:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class Warehouse:
    """Named warehouse tables, either built lazily or read from storage."""

    def __init__(self, tables: Callable[[str], DataFrame], location: str | None = None, names: list[str] | None = None):
        self._tables = tables
        self.location = location
        self.names = names or []

    @classmethod
    def from_sources(cls, sources: Sources) -> "Warehouse":
        builder = MartBuilder(sources)
        return cls(builder.table)

    @classmethod
    def open(cls, spark: SparkSession, run_path: str) -> "Warehouse":
        """The tables of one stored run folder."""
        return cls(lambda name: spark.read.parquet(f"{run_path}/{name}"), run_path)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._tables(name)

    def table(self, name: str) -> DataFrame:
        return self._tables(name)

    def register_views(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Expose tables as temporary views (``<prefix><name>``) for ``spark.sql``."""
        registered = []
        for name in names or WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")
            registered.append(f"{prefix}{name}")
        return registered


# ------------------------------------------------------------------ checks


class WarehouseCheckError(RuntimeError):
    """A stored table broke a key or reference rule."""


def duplicate_keys(df: DataFrame, keys: list[str]) -> int:
    """Number of key values that occur more than once (NULL keys included).

    Digests of the keys are counted first, which is much cheaper for a large fact; the keys themselves only where a digest repeats.
    """
    digest = F.xxhash64(*keys)
    repeated = df.groupBy(digest.alias("_digest")).count().where(F.col("count") > 1).select("_digest")
    if repeated.isEmpty():
        return 0
    suspects = df.select(*keys, digest.alias("_digest")).join(repeated, "_digest", "left_semi")
    return suspects.groupBy(*keys).count().where(F.col("count") > 1).count()


def orphan_keys(fact: DataFrame, column: str, dim: DataFrame) -> int:
    """Number of distinct fact key values with no dimension row.

    Both sides are grouped together rather than joined, so each task sends a key once, however many fact rows hold it.
    """
    known = dim.where(F.col(column).isNotNull()).select(column, F.lit(True).alias("_known"))
    keys = fact.select(column, F.lit(False).alias("_known")).unionAll(known)
    return keys.groupBy(column).agg(F.max("_known").alias("_known")).where(~F.col("_known")).count()


def outline_of(fact: DataFrame) -> DataFrame:
    """One row per review of ``fact_business``: its keys, the number of its rows and a checksum of their pairs of category and day.

    A review's rows lie together, so they are summed up before the shuffle, which then grows with the reviews and not with the fact.
    """
    pairs = F.bit_xor(F.xxhash64("category_id", "checkin_id")).alias("pairs")
    return written(fact.groupBy("review_id", "business_id", "hours_id", "location_id").agg(F.count(F.lit(1)).alias("n"), pairs), "fact_outline")


def irregular_facts(fact: DataFrame, outline: DataFrame, categories: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of ``fact_business`` whose categories, days and uniqueness are still to be checked: usually none.

    A review is regular if it has one outline, whose number and checksum are those of its business's categories
    times its check-in days in the dimensions.  Then each pair occurs once and is known.
    """
    pairs = categories.select("business_id", "category_id").join(days.select("business_id", "checkin_id"), "business_id")
    due = pairs.groupBy("business_id").agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("category_id", "checkin_id"))).alias("due"))
    held = outline.groupBy("review_id").agg(F.count(F.lit(1)).alias("outlines"), F.min("business_id").alias("business_id"), F.min(F.struct("n", "pairs")).alias("held"))
    regular = (F.col("outlines") == 1) & F.col("held").eqNullSafe(F.col("due"))
    odd = written(held.join(due, "business_id", "left").where(~regular).select(F.col("review_id").alias("odd")), "irregular_reviews")
    return fact.limit(0) if odd.isEmpty() else fact.join(odd, F.col("review_id").eqNullSafe(F.col("odd")), "left_semi")


#: The dimensions whose rows of one business are paired with each other in its fact.
PAIRED = ["dim_category", "dim_checkin"]


def fact_keys(fact: DataFrame, categories: DataFrame, days: DataFrame, rows: Callable[[str], DataFrame]) -> Callable[..., DataFrame]:
    """Where to check the keys of a table, or one of its columns: ``rows`` of that name, and for ``fact_business`` the few rows that matter."""
    outline = outline_of(fact)
    irregular = irregular_facts(fact, outline, categories, days)

    def keys_of(name: str, column: str | None = None) -> DataFrame:
        if name != "fact_business":
            return rows(name)
        return outline if column in outline.columns else irregular

    return keys_of


def check_tables(spark: SparkSession, run_path: str, names: list[str], published: Warehouse | None = None) -> None:
    """Fail when a stored table repeats its key or a fact key has no dimension row.

    With ``published``, the new tables are also checked against the published ones that stay in use beside them.
    """
    kept = [] if published is None else [n for n in published.names if n not in names]

    def rows(name: str) -> DataFrame:
        return published.table(name) if name in kept else spark.read.parquet(f"{run_path}/{name}")

    present = {*names, *kept}
    keys_of = lambda fact, column=None: rows(fact)
    if {"fact_business", *PAIRED} <= present and {"fact_business", *PAIRED} & set(names):
        keys_of = fact_keys(rows("fact_business"), *[rows(d) for d in PAIRED], rows)

    def duplicates(name: str) -> str | None:
        dup = duplicate_keys(keys_of(name), TABLE_KEYS[name])
        return f"{name}: {dup} repeated values of {TABLE_KEYS[name]}" if dup else None

    def orphans(fact: str, column: str, dim: str) -> str | None:
        n = orphan_keys(keys_of(fact, column), column, rows(dim))
        return f"{fact}.{column}: {n} values without a {dim} row" if n else None

    checks = [lambda n=n: duplicates(n) for n in names]
    checks += [
        lambda f=f, c=c, d=d: orphans(f, c, d)
        for f, c, d in FOREIGN_KEYS
        if {f, d} <= present and {f, d} & set(names)
    ]
    fail_on([p for p in run_together(checks) if p])


def fail_on(problems: list[str]) -> None:
    if problems:
        raise WarehouseCheckError("; ".join(problems))


# ------------------------------------------------------------ store/publish


def stage(spark: SparkSession, builder: MartBuilder, run_path: str, names: list[str]) -> None:
    """Store what tables are built from below the run's ``_stage`` and build from the stored rows from now on."""

    def store(name: str) -> None:
        path = f"{run_path}/{STAGE}/{name}"
        builder.table(name).write.mode("errorifexists").parquet(path)
        builder.use(name, spark.read.parquet(path))

    run_together([lambda n=n: store(n) for n in names])


class KeysCollided(RuntimeError):
    """Natural keys of a dimension share a digest; they have keys of their own now."""


def resolve_keys(builder: MartBuilder, dimensions: list[str]) -> None:
    """Stop with ``KeysCollided`` after resolving the collisions in stored dimensions, if there are any."""

    def resolve(name: str) -> bool:
        texts = builder.natural_keys(name).select(builder.keys.text(name).alias("text"))
        return builder.keys.resolve(name, texts, builder.table(name).select(F.col(TABLE_KEYS[name][0]).alias("key")))

    if any(run_together([lambda n=n: resolve(n) for n in dimensions if n in NATURAL_KEYS])):
        raise KeysCollided()


def published_keys(spark: SparkSession, root: str) -> DimensionKeys:
    """How the published tables resolve collisions of surrogate keys."""
    resolved: dict[str, dict[str, int]] = {}
    published = open_latest(spark, root) if latest_run(spark, root) else None
    if published and RESOLVED_KEYS in published.names:
        for row in published.table(RESOLVED_KEYS).collect():  # a few rows, see DimensionKeys.resolve
            resolved.setdefault(row["dimension"], {})[row["text"]] = row["key"]
    return DimensionKeys(resolved)


def write_tables(
    spark: SparkSession,
    builder: MartBuilder,
    run_path: str,
    names: list[str],
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Write ``names`` as Parquet below ``run_path``; return (table_name, row_count).

    The unique sources that these tables need, and only those, are stored first (below ``_stage``)
    and every table is built from them; each written table then serves the tables after it, and a summary and its
    fact share one stored base, so nothing is computed twice.  Each table is written in full to
    its own new folder (an existing folder is an error, never overwritten).
    Row counts are read back from the written files.  ``after_table`` is
    called after each table, for progress reporting.
    """

    def store(name: str) -> int:
        path = f"{run_path}/{name}"
        builder.table(name).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count()

    needed = list(dict.fromkeys(source for name in names for source in BUILT_FROM[name]))
    counts = {}
    stage(spark, builder, run_path, [n for n in needed if n not in BASES])
    for wave in build_waves(names):
        if set(wave) & {"business_summary", "user_summary", "fact_business", "fact_users"}:
            stage(spark, builder, run_path, [n for n in needed if n in BASES])
        for name, n in zip(wave, run_together([lambda n=n: store(n) for n in wave])):
            counts[name] = n
            builder.use(name, spark.read.parquet(f"{run_path}/{name}"))
            if after_table is not None:
                after_table(name)
        resolve_keys(builder, wave)
    return spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")


def build_tables(
    spark: SparkSession,
    sources: Sources,
    root: str,
    names: list[str],
    after_table: Callable[[str], None] | None = None,
    keys: DimensionKeys | None = None,
) -> tuple[str, DataFrame]:
    """Build, store, check and publish ``names`` into a new run below ``root``.

    Returns the run folder and the (table_name, row_count) rows.  Errors
    propagate; an unpublished run is simply ignored by readers.  Published tables that are not built anew stay in
    use; if their keys no longer fit the new ones, the build fails instead of publishing a mixture.

    Natural keys with the same digest are found when the dimensions are stored.  The build then starts again, in another run, with
    other keys for all but one of them.  The published warehouse remembers these, so later builds and deliveries use them too.
    """
    keys = keys or published_keys(spark, root)
    run_id = new_run_id()
    run_path = f"{root.rstrip('/')}/runs/{run_id}"
    published = open_latest(spark, root) if latest_run(spark, root) else None
    try:
        counts = write_tables(spark, MartBuilder(sources, keys), run_path, names, after_table)
    except KeysCollided:
        return build_tables(spark, sources, root, names, after_table, keys)
    check_tables(spark, run_path, names, published)
    staged = dict.fromkeys(f"{STAGE}/{source}" for name in names for source in BUILT_FROM[name] if source not in BASES)
    rows = [(r["table_name"], r["row_count"], [run_id]) for r in counts.collect()]  # one row per table
    resolved = [(dimension, text, key) for dimension, pairs in keys.resolved.items() for text, key in pairs.items()]
    if resolved:
        spark.createDataFrame(resolved, "dimension string, text string, key long").write.parquet(f"{run_path}/{RESOLVED_KEYS}")
        staged[RESOLVED_KEYS] = None
    publish(spark, root, run_id, rows + [(name, None, [run_id]) for name in staged])
    return run_path, counts


MANIFEST_SCHEMA = "table_name string, row_count bigint, segments array<string>"


def publish(spark: SparkSession, root: str, run_id: str, tables: list[tuple[str, int | None, list[str]]]) -> None:
    """Make a completed run visible by writing its manifest: name, row count and segments of each table.

    The manifest folder commits atomically with Spark's ``_SUCCESS`` protocol;
    until then readers keep seeing the previous run.
    """
    manifest = spark.createDataFrame(tables, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/published/run_id={run_id}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id below ``root``, or None."""
    try:
        manifests = spark.read.parquet(f"{root.rstrip('/')}/published")
    except Exception as err:  # no run has been published yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    row = manifests.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """table_name, run_id, row_count and segments of each table in the newest published run that holds it."""
    manifests = spark.read.schema(f"{MANIFEST_SCHEMA}, run_id string").parquet(f"{root.rstrip('/')}/published")
    return manifests.groupBy("table_name").agg(
        F.max("run_id").alias("run_id"),
        F.max_by("row_count", "run_id").alias("row_count"),
        F.max_by(F.coalesce("segments", F.array("run_id")), "run_id").alias("segments"),
    )


def read_segments(spark: SparkSession, root: str, name: str, segments: list[str]) -> DataFrame:
    """A stored table from its segments, oldest first; rows whose key a later segment replaces are left out."""
    runs = f"{root.rstrip('/')}/runs"
    parts, replaced = [], None
    for run in reversed(segments):
        rows = spark.read.parquet(f"{runs}/{run}/{name}")
        parts.append(rows if replaced is None else rows.join(replaced, replaced.columns, "left_anti").select(rows.columns))
        if name in REPLACED_BY and run != segments[0]:
            keys = spark.read.parquet(f"{runs}/{run}/_replaced/{REPLACED_BY[name]}")
            replaced = keys if replaced is None else replaced.unionAll(keys)
    return reduce(DataFrame.unionByName, parts)


def open_latest(spark: SparkSession, root: str) -> Warehouse:
    """The published warehouse below ``root``, each table from the newest run that holds it.

    A run that builds only some tables thus leaves the others visible.  Keys are
    hashed from natural keys, so tables of different runs still join.
    """
    newest = latest_run(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no published warehouse below {root}")
    segments = {r["table_name"]: r["segments"] for r in published_tables(spark, root).collect()}  # one row per table
    return Warehouse(
        lambda name: read_segments(spark, root, name, segments.get(name, [newest])), f"{root.rstrip('/')}/runs/{newest}", list(segments)
    )


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of every published table."""
    return published_tables(spark, root).where(~F.startswith("table_name", F.lit(STAGE))).select("table_name", "row_count")
