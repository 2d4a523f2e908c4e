"""vigil: Spark-native analytics for cluster telemetry.

Metrics, logs and traces of hosts and containerised applications become typed
Spark tables; range queries, counter rates, alerts, log counts, trace sampling
and exports are DataFrame-to-DataFrame functions over them.

Subpackages:

* ``functions`` -- column expressions shared by every job (series keys, rounding,
  step grids, hashing).
* ``sources`` -- readers and decoders: parquet tables, broker topics, JSON
  envelopes, span documents, text log formats.
* ``operators`` -- reusable transformations (selectors, step evaluation,
  counter rates, sustained alerts, sampling, upserts ...).
* ``plans`` -- the named jobs: each takes ``(spark, root)``, reads the tables
  under ``root`` and returns its result DataFrame.
* ``streaming`` -- Structured Streaming forms of the continuous jobs.
"""

__version__ = "0.1.0"
