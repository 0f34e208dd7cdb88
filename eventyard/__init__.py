"""eventyard: a Spark-native warehouse for learning-platform events.

Delivered JSON event files are flattened into a day-partitioned landing zone,
validated, upserted into a fact table on ``(id, batch_date)`` and published
only after a row-count audit. Around the fact table sits a star schema with a
type 2 (slowly changing) user dimension, and a set of reports answers product
and user activity questions with point-in-time joins.

Layout:

* ``functions``  -- column expressions (timestamp parsing, file-name rules).
* ``sources``    -- readers and writers (JSON event files, the Parquet
  warehouse, SQL over registered views).
* ``operators``  -- DataFrame -> DataFrame building blocks (flattening,
  validation, lookups, upsert, SCD2, ordered-sequence helpers).
* ``plans``      -- jobs that read a folder of tables and return a DataFrame.
* ``streaming``  -- Structured Streaming versions of ingest and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
