"""Groups of linked ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.session import written


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``, the smallest id that a series of links leads to, of every id in ``links`` (``a``, ``b``).

    Each round every id takes over the smallest id that it or a neighbour knows of, and then what that
    id knows in turn, so known ids travel ever further.  Rounds are stored, which keeps plans short.
    """
    # Each id is its own neighbour too, so it never forgets what it knows.
    ends = [links.select(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("ab", "ba", "aa", "bb")]
    both = written(reduce(DataFrame.unionAll, ends).distinct(), "links")
    known = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("smallest")), "linked")
    while True:
        heard = both.join(known.select(F.col("id").alias("b"), "smallest"), "b").groupBy(F.col("a").alias("id")).agg(F.min("smallest").alias("smallest"))
        next_known = heard.alias("h").join(known.select(F.col("id").alias("smallest"), F.col("smallest").alias("beyond")), "smallest")
        next_known = written(next_known.select("id", F.least("smallest", "beyond").alias("smallest")), "linked")
        # Ids only ever get smaller, so equal tables mean that nothing is left to learn.
        if next_known.join(known, ["id", "smallest"], "left_anti").isEmpty():
            return known
        known = next_known
