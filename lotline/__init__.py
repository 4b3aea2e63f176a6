"""lotline: property valuation and comparable-sales analytics on Apache Spark.

The package cleans raw house-sale records, groups them into market segments, trains boosted-tree
price models with Spark ML, and answers whole tables or streams of valuation requests with an
estimate, the nearest comparable sale and comparisons across neighborhoods.

Layout:

* ``sources``   -- declared schemas, table readers, snapshot, lookup, model and response storage.
* ``functions`` -- column expressions: parsing, derived features, hashing, display formats.
* ``operators`` -- DataFrame-to-DataFrame operators: cleaning, validation, profiles, band and
  nearest-neighbor joins, preprocessing estimators, models, evaluation, reports.
* ``plans``     -- runnable jobs that read the tables from a folder and compose the operators.
* ``streaming`` -- Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
