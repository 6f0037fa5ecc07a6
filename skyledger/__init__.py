"""skyledger: airline sales and operations analytics on Apache Spark.

The package is organised by role:

* ``skyledger.session``   - SparkSession settings and the shared work folder.
* ``skyledger.tables``    - a lazy handle on the airline tables (Parquet folder or catalog).
* ``skyledger.functions`` - column expressions (calendar, clock, text, time-of-day helpers).
* ``skyledger.operators`` - reusable DataFrame operators (top-k, extremes, data-quality checks,
  table changes, hierarchy walks, unpivoting).
* ``skyledger.sources``   - readers and writers (CSV, JSON endpoints, INSERT dumps, the flight
  landing feed, Parquet/catalog sinks).
* ``skyledger.plans``     - the business jobs: reports, views, analytics, integrity rules, write
  guards, the audit trail and ETL loads.
* ``skyledger.streaming`` - Structured Streaming versions of the ingest and audit jobs.
"""

from skyledger.tables import Tables

__all__ = ["Tables"]
