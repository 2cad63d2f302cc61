"""logmart: daily KPI marts over nested app and web event logs, on Spark.

Subpackages:

* ``functions`` — column expressions (local dates, Sunday-start weeks, safe
  array access, ratio rounding).
* ``sources`` — declared schemas, readers, and date-partitioned mart writes.
* ``operators`` — DataFrame-to-DataFrame measures: enrichment, active users,
  sessions, catalogue quality, log hygiene, sketches, forecasts.
* ``plans`` — the indicator marts and their re-runnable refreshes.
* ``streaming`` — Structured Streaming jobs over landing log files.
* ``jobs`` — one ready-to-run function of ``(spark, data_dir)`` per query.
"""
