"""chainsleuth: attack-transaction detection over chain transaction and call-trace tables, on Spark.

Layout:

* ``sources``   – declared schemas, table readers, cleaning ingest, feature-file loaders and sinks.
* ``functions`` – column expressions shared by the operators (ratios, call-tree shape, formats).
* ``operators`` – DataFrame -> DataFrame building blocks (scope, history, traces, preprocessing,
  folds, resampling, model, evaluation, similarity).
* ``plans``     – end-to-end jobs: read the tables under a data folder and run a whole query.
* ``streaming`` – Structured Streaming forms of ingest and of the running features.
"""

__all__ = ["session"]
