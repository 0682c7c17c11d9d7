"""fitcast: spare-parts fitment, market potential and demand forecasting on Spark.

The package is organised by role:

* ``sources``   - declared table schemas, readers, generators and table sinks.
* ``functions`` - reusable column expressions (predicates, hashes, scores).
* ``operators`` - DataFrame -> DataFrame building blocks (fitment, market,
  audit, quality, forecast).
* ``plans``     - named jobs that read a folder of source tables and compose
  operators with the business parameters (as-of date, reporting year).
* ``streaming`` - Structured Streaming and batch-incremental maintenance jobs.
"""

AS_OF_DATE = "2025-12-31"
REPORTING_YEAR = 2025
