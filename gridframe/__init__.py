"""gridframe: Spark jobs that prepare and report on power-market planning data.

The package turns plant registers, layered analyst assumptions, metered load,
renewable profiles, fuel sheets and transmission registers into the long
tables a dispatch model reads, and turns the model's results into reports.

Layout:

* ``functions`` - column expressions (text cleaning, calendars, name parsing).
* ``operators`` - reusable DataFrame operators (reshaping, scoped lookups,
  merges, fingerprints, checks).
* ``sources``   - table readers with declared schemas and the sinks that write
  partitioned tables, archives and CSV exports.
* ``plans``     - the domain jobs, each a pure function of DataFrames plus a
  thin ``*_job(spark, data_dir, ...)`` wrapper that reads the tables.
* ``streaming`` - the incremental form of the hourly load job.
"""

__version__ = "0.1.0"
