"""Review-site data warehouse on Spark.

Raw business, check-in, tip, review, reviewer and elite-year records are
cleaned, given stable surrogate keys and shaped into two star schemas (a user
mart and a business mart sharing a review dimension).  Reports over the marts
run as ordinary DataFrame queries.

Subpackages:

* ``sources``   readers and writers for CSV, JSON lines, Parquet and JDBC
* ``functions`` column expressions (keys, date parsing, weekday names, ...)
* ``operators`` DataFrame operators built from Spark primitives
* ``plans``     warehouse builders, reports and batch jobs
* ``streaming`` Structured Streaming and incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
