"""ledgerlake: spreadsheet deliveries of public-pension data turned into typed, query-ready tables on Spark.

Layers:

* ``sources``   - reading bronze text tables, decoded workbook cells, CSV and Parquet sinks, the ingestion ledger.
* ``functions`` - ``Column -> Column`` cleaning and feature expressions (all JVM-side, no Python UDFs).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: type contracts, profiling, deduplication,
  latest-delivery selection, reshaping.
* ``pensions``  - the pension data model: dataset registry, gold table specs and analytic reports.
* ``plans``     - the batch jobs that chain the layers: bronze to silver, silver to gold, profiling, refresh.
* ``streaming`` - incremental ingestion of workbook listings with Structured Streaming.
"""

__version__ = "0.1.0"
