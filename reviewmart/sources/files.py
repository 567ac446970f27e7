"""File sources: CSV exports, JSON lines and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmart.sources.schemas import BUSINESS, CHECKIN, TIP

# The CSV reader turns an empty unquoted field into this marker and then into
# NULL; a quoted empty field ("") stays an empty string.  The marker is a
# private-use character, which exported text does not contain.
NULL_MARKER = "\ue000"


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row, every column as text, picked by name.

    Columns are matched to ``schema`` by header name, so the file may order
    them differently or carry extra columns.  Quoted fields may hold commas,
    doubled quotes and newlines; a quoted empty field reads as an empty
    string and an empty unquoted field as NULL.  Nothing is trimmed or cast.

    Records spanning lines force one task per file, so large exports should
    be spread over many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tip_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tip export: text, date, compliment_count, business_id, user_id as text."""
    return read_csv_text(spark, path, TIP)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines read with a declared schema (no inference pass over the data).

    A missing key reads as NULL, a missing nested object as a NULL struct and
    unknown keys are ignored.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    """Business records with the nested opening-hours struct."""
    return read_json_lines(spark, path, BUSINESS)


def read_checkin_json(spark: SparkSession, path: str) -> DataFrame:
    """Check-in records: business_id and the raw comma-separated time list."""
    return read_json_lines(spark, path, CHECKIN)


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write a text table as CSV with a header, quoting where needed.

    Embedded quotes are doubled, an empty string is written as ``""`` and
    NULL as nothing, so :func:`read_csv_text` reads the rows back unchanged.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON lines, one object per row, NULL fields omitted."""
    df.write.mode("errorifexists").json(path)
