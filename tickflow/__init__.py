"""tickflow: market-trade ingestion, anomaly scoring and dashboard analytics on Spark.

Subpackages:

* ``functions`` — JVM-side column expressions (JSON fields, time buckets, text);
* ``sources`` — schema-first readers and sinks for the log, the trade table and frames;
* ``operators`` — DataFrame-to-DataFrame operators (frames, log, coercion, scoring, market);
* ``plans`` — batch queries and jobs over a folder of tables;
* ``streaming`` — Structured Streaming jobs, including the stateful scorer.
"""
