"""kestrel: retail, telemetry, catalogue and workflow data jobs on Spark.

The package is organised by what a module does, not by domain alone:

* ``sources``   -- readers and writers (CSV, JSON, text, Parquet, Avro, file topics,
                   versioned snapshot folders, hour archives).
* ``functions`` -- column-level building blocks (flags, years, JSON, binary records).
* ``operators`` -- table-level building blocks (distributed ranks, keyed updates,
                   inserts with new ids, bulk lookups, set operations, dedupe).
* ``plans``     -- the domain transforms: DataFrames in, DataFrames out.
* ``streaming`` -- Structured Streaming pipelines with exactly-once state upkeep.
* ``jobs``      -- runnable jobs that read a folder of tables and run one plan.
"""


