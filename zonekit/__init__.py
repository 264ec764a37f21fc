"""zonekit: rule-based validation, quarantine routing and reporting on Spark.

Raw adverse-event reports are checked against declarative rules written as
native Spark expressions. Rows that pass are appended to a processed zone
(Parquet, partitioned by study); rows that fail go to a quarantine zone with
every reason they failed. Reports, audits, corrections and streaming jobs run
over the two zones as ordinary DataFrame plans.

Subpackages:

* ``functions``  column expressions (blank test, strict dates, UTC buckets, percentages)
* ``operators``  reusable operators (rules, top-k, fix chains, heavy hitters, sampling, as-of)
* ``sources``    table, CSV and zone I/O
* ``plans``      the adverse-event rules, reports, ingest and audit jobs
* ``streaming``  Structured Streaming versions of ingest and the running counts
"""

__version__ = "0.1.0"
