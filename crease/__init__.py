"""Ball-by-ball cricket analytics on Spark.

Every analysis is a function from a :class:`~crease.sources.tables.CricketTables`
(the twelve feed tables, read with declared schemas) to a Spark ``DataFrame``
built from Spark's own relational operators, so Catalyst can prune columns,
push filters into the Parquet scans and choose join strategies by size.
"""

from crease.sources.tables import CricketTables

__all__ = ["CricketTables"]
