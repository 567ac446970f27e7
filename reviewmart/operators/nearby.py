"""Pairs of places within a distance of each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def on_earth(latitude: str, longitude: str) -> Column:
    """Whether both coordinates are given and possible; NaN is above every number and so is not."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places in two struct columns, exact down to metres."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lon = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_pairs(places: DataFrame, km: float, equal: list[str] = [], crowd: int = 2000) -> DataFrame:
    """Every ordered pair ``a``, ``b`` of rows (as structs) at most ``km`` apart and equal in the columns ``equal``.

    ``places`` needs valid ``latitude`` and ``longitude``.  A row is also paired with itself.

    Places are sorted into cubes in space, not into degrees, so neither the poles nor the date line are special.
    A cube is as wide as the search, so a place looks for others in at most eight.  Only places that share a cube and the ``equal``
    columns are compared.  Where more than ``crowd`` of them do, the ones that look are split over several tasks.
    """
    reach = 2 * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-6) + 1e-12
    width = 2 * reach
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    row = places.select(F.struct("*").alias("place"), *equal, *[v.alias(f"_{n}") for n, v in axes.items()])
    keys = [*equal, *(f"_{n}_cube" for n in axes)]
    found = row.select(F.col("place").alias("b"), *equal, *[F.floor(F.col(f"_{n}") / width).alias(f"_{n}_cube") for n in axes])
    looking = row.withColumnRenamed("place", "a")
    for n in axes:
        cubes = F.sequence(F.floor((F.col(f"_{n}") - reach) / width), F.floor((F.col(f"_{n}") + reach) / width))
        looking = looking.withColumn(f"_{n}_cube", F.explode(cubes))
    crowds = found.groupBy(keys).agg(F.ceil(F.count("*") / crowd).alias("_parts")).where("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    looking = looking.join(crowds, keys, "left").withColumn("_part", F.pmod(F.xxhash64("a"), parts))
    found = found.join(crowds, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    pairs = looking.select("a", "_part", *keys).join(found.select("b", "_part", *keys), [*keys, "_part"])
    return pairs.select("a", "b").where(distance_km("a", "b") <= km)
