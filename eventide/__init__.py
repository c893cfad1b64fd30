"""eventide: Spark jobs for bike-share trips, assessment attempts and game events.

The package is organised the way the data flows:

* ``sources``   -- reading tables and topics, landing Parquet, catalog registration
* ``functions`` -- column expressions shared by many jobs (time parts, rounding, JSON)
* ``operators`` -- reusable DataFrame building blocks (top-k, bounded broadcast, profiles)
* ``plans``     -- the analyses themselves, as DataFrame -> DataFrame functions
* ``streaming`` -- Structured Streaming versions of the event pipelines
* ``jobs``      -- entry points taking ``(spark, tables_dir)`` that read the input
  tables, run one analysis and return its result
"""

