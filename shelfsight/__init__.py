"""shelfsight: retail point-of-sale analytics written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared-schema readers for the feeds and reference tables.
* ``functions`` - column expressions (key cleaning, statistics, text).
* ``operators`` - reusable DataFrame operators (latest version, densify,
  global ordering, rule joins, graph iterations, versioned tables).
* ``plans``     - the jobs: ingest, LOESS baseline, alerts, measurement,
  experiments, forecasting, cost to serve, reports, text, vectors, graphs.
* ``streaming`` - Structured Streaming jobs over file sources.
"""

__version__ = "0.1.0"
