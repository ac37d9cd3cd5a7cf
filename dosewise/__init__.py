"""dosewise: drug-shipment analytics on Spark.

Reads shipment transaction records and the population, location, buyer and
labour-force tables around them, and computes corrected shipment tables,
rollups, per-capita rates, regressions, clusters and chart-ready tables as
DataFrame and MLlib jobs.

Layout:

- ``sources``: table and delimited-file readers with declared schemas.
- ``functions``: column expressions (normalisation, date parsing, code lists).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: named analyses over a folder of tables, one function per query.
- ``streaming``: incremental ingest and rollups kept current by upsert.
"""

__version__ = "0.1.0"
