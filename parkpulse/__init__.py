"""parkpulse: ride and park sensor telemetry analytics on Apache Spark.

The package turns raw record-log telemetry (JSON messages, one-line
fragments of indented JSON, reading files and sealed reading files) into
maintenance reports, alerts, running statistics, histograms and data
quality checks.  Every operator is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch jobs over stored tables and the
micro-batches of Structured Streaming queries.

Layout:

* ``sources``    reading tables, record logs and writing sinks
* ``functions``  column expressions (JSON fields, times, tokens, crypto)
* ``operators``  table operators (reports, metrics, quality checks)
* ``plans``      named jobs that read tables and compose operators
* ``streaming``  long-running Structured Streaming jobs
"""

__version__ = "0.1.0"
