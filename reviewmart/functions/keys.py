"""Stable surrogate keys.

A dimension key must be equal for equal natural keys, distinct for distinct
ones and identical on every run and every partitioning.  Numbering rows
(``monotonically_increasing_id``, ``row_number``) gives none of that, so keys
are derived from the natural key itself: each part is written as
``<utf8 byte length>:<text>`` (or ``N`` for NULL), the parts are joined with
``|`` - an encoding that cannot make two different keys look alike - and the
first 64 bits of its MD5 digest are read as a signed BIGINT.

Computing a key needs no shuffle and no lookup table, so links and facts can
compute it wherever the natural key is at hand.  A 64-bit digest can still
collide (about a 3% chance among 10^9 keys).  Warehouse builds look for that, and
``DimensionKeys`` then gives all but one of the colliding natural keys another key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, StringType


def key_text(col: Column, data_type: DataType | None = None) -> Column:
    """Text form of one natural-key part, in the injective ``len:text`` encoding."""
    if isinstance(data_type, (DoubleType, FloatType)):
        # +0.0 turns -0.0 into 0.0, which compares equal to it in grouping.
        text = (col + F.lit(0.0)).cast("string")
    elif isinstance(data_type, (StringType, DateType)) or data_type is None:
        text = col.cast("string")
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit("N")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_key(*parts: Column | tuple[Column, DataType]) -> Column:
    """Signed 64-bit key from the natural-key columns ``parts``.

    Pass ``(column, type)`` pairs for floating-point parts so that their text
    form is normalised; other parts may be given as plain columns.
    """
    return digest(natural_text(*parts))


def natural_text(*parts: Column | tuple[Column, DataType]) -> Column:
    """The natural key as one text, different for different keys."""
    return F.concat_ws("|", *[key_text(*part) if isinstance(part, tuple) else key_text(part) for part in parts])


def digest(text: Column, bits: int = 64) -> Column:
    """The first ``bits`` bits of the MD5 digest of ``text`` as a signed BIGINT."""
    return F.shiftright(F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint"), 64 - bits)


# The columns that make up the natural key of each dimension.
NATURAL_KEYS = {
    "dim_category": ["business_id", "category"],
    "dim_checkin": ["business_id", "date"],
    "dim_hours": ["business_id"],
    "dim_location": ["location", "city", "state", "postal_code", "latitude", "longitude"],
    "dim_tip": ["business_id", "compliment_count", "date", "text"],
    "dim_elite": ["year"],
    "dim_time": ["member_since"],
}
FLOATING = {"latitude", "longitude"}


class DimensionKeys:
    """The surrogate key of each dimension, computed from the natural key's columns.

    ``resolved`` lists, per dimension, the few natural keys whose digest belongs to another one, with the key that they
    have instead.  ``bits`` shortens the digests.
    """

    def __init__(self, resolved: dict[str, dict[str, int]] | None = None, bits: int = 64):
        self.resolved, self.bits = resolved or {}, bits

    def text(self, dimension: str) -> Column:
        return natural_text(*[(F.col(c), DoubleType()) if c in FLOATING else F.col(c) for c in NATURAL_KEYS[dimension]])

    def of(self, dimension: str) -> Column:
        key = digest(self.text(dimension), self.bits)
        resolved = self.resolved.get(dimension)
        if not resolved:
            return key
        other = F.create_map(*[F.lit(x) for pair in resolved.items() for x in pair])
        return F.coalesce(F.try_element_at(other, self.text(dimension)), key)

    def resolve(self, dimension: str, texts: DataFrame, taken: DataFrame) -> bool:
        """Give colliding natural keys of a dimension keys of their own; False if there are none.

        ``texts`` (``text``) are its natural keys and ``taken`` (``key``) the keys in use.  The first of the natural keys
        with one digest, in text order, keeps it.  The others take the digest of their text with a number behind it, the first that is free.
        """
        twice = taken.groupBy("key").count().where("count > 1").select("key")
        if twice.isEmpty():
            return False
        same = texts.distinct().withColumn("key", digest(F.col("text"), self.bits))
        # Few rows, as they grow with the square of the number of keys divided by 2^65.
        colliding = sorted((r["key"], r["text"]) for r in same.join(twice, "key", "left_semi").collect())
        late = [text for (key, text), before in zip(colliding, [(None, None), *colliding]) if key == before[0]]
        resolved: dict[str, int] = {}
        number = 0
        while missing := [text for text in late if text not in resolved]:
            number += 1
            tried = texts.sparkSession.createDataFrame([(t, f"{t}|#{number}") for t in missing], "text string, longer string")
            tried = tried.withColumn("key", digest(F.col("longer"), self.bits)).join(taken, "key", "left_anti")
            for row in sorted(tried.collect(), key=lambda r: r["text"]):
                if row["key"] not in resolved.values():
                    resolved[row["text"]] = row["key"]
        self.resolved[dimension] = self.resolved.get(dimension, {}) | resolved
        return bool(resolved)


KEYS = DimensionKeys()
