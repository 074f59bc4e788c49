"""Keyed sensor-stream analytics on Spark.

The package turns streams of keyed readings (sensor id, event time, value) into
running aggregates, windows, alerts, change logs and sink writes. Every operator
is a plain function from DataFrame to DataFrame, so the same logic serves batch
tables and Structured Streaming micro-batches.

Sub-packages:

* ``functions`` - column expressions (field splitting, text forms, hashing, line parsing)
* ``sources``   - readers for typed readings, text lines, CSV tables and topic records
* ``operators`` - projections, partitioning, aggregates, windows, lateness, alerts, state
* ``sinks``     - CSV files, topics, key-value hashes, search documents, JDBC upserts
* ``streaming`` - streaming forms of the operators and restartable jobs
* ``plans``     - ready-made jobs that read a folder of tables and return a result
"""

__all__ = ["session"]
