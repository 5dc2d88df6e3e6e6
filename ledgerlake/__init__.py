"""ledgerlake: commerce analytics on Spark.

Two workloads share one library:

* the marketplace lake: nine marketplace extracts converted to Parquet,
  catalogued, and answered by KPI queries (``ledgerlake.plans.marketplace``);
* the retail warehouse: one sales-line staging table, cleaned into a star
  schema with quality checks and six analytics views
  (``ledgerlake.plans.sales``, ``ledgerlake.plans.warehouse``).

Every operator is a DataFrame -> DataFrame function; reads and writes sit at
the edges in ``ledgerlake.sources`` and ``ledgerlake.streaming``.
"""

__version__ = "0.1.0"
