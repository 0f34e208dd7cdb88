"""Applies roster changes to the type 2 user dimension as they arrive, in any order.

A change can take effect before others that were applied already; it then splits a closed
version. So the history of each user whom a micro-batch concerns is built anew from the
versions that the stream began with and from all changes received so far. The
result depends on the set of changes alone, not on their order or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventyard.operators.scd2 import apply_changes, dense_numbers
from eventyard.plans.dimensions import USER_DIMENSION
from eventyard.schemas import DIM_USER, USER_ATTRIBUTES, USER_COLUMNS
from eventyard.sources.warehouse import Warehouse, new_run_id

FIRST_VERSIONS, RECEIVED_CHANGES = "dim_user_before_stream", "received_profile_changes"
CHANGE = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("user_id", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in USER_ATTRIBUTES],
])


class RosterSink:
    """The ``foreachBatch`` sink. While the stream runs, nothing else should write the user dimension."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        wh = self.wh
        wh.finish_installs(USER_DIMENSION, DIM_USER)
        if not wh.is_complete(wh.table_path(FIRST_VERSIONS)):
            wh.replace_table(wh.read(wh.table_path(USER_DIMENSION), DIM_USER), wh.table_path(FIRST_VERSIONS))
        received = wh.table_path(RECEIVED_CHANGES)
        batch = batch.select(*CHANGE.fieldNames())
        # A repeated batch or record adds nothing.
        wh.append(batch.dropDuplicates(["change_id"]).join(wh.read(received, CHANGE).select("change_id"), "change_id", "left_anti"), received)
        users = batch.select("user_id").distinct()
        run_id = new_run_id()
        wh.replace_table(self._rebuilt(users), wh.staging_path(run_id, USER_DIMENSION))
        wh.install_staged(run_id, USER_DIMENSION, DIM_USER)

    def _rebuilt(self, users: DataFrame) -> DataFrame:
        """The dimension with new histories for ``users``; versions that stay keep their surrogate keys."""
        wh = self.wh
        current = wh.read(wh.table_path(USER_DIMENSION), DIM_USER)
        first = wh.read(wh.table_path(FIRST_VERSIONS), DIM_USER).join(users, "user_id", "left_semi")
        changes = wh.read(wh.table_path(RECEIVED_CHANGES), CHANGE).join(users, "user_id", "left_semi")
        history, _ = apply_changes(first.select(*USER_COLUMNS), changes)
        kept = history.join(first.select("user_id", "user_sk"), ["user_id", "user_sk"], "left_semi")
        added = history.join(first.select("user_id", "user_sk"), ["user_id", "user_sk"], "left_anti").drop("user_sk")
        streamed = current.join(first.select("user_sk"), "user_sk", "left_anti").select("user_id", "effective_date", "user_sk")
        keyed = added.join(streamed, ["user_id", "effective_date"], "left")
        last = current.agg(F.max("user_sk")).first()[0] or 0
        partitions = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
        fresh = dense_numbers(keyed.where("user_sk is null").drop("user_sk"), ["user_id", "effective_date"], last, partitions).withColumnRenamed("seq", "user_sk")
        parts = [current.join(users, "user_id", "left_anti"), kept, keyed.where("user_sk is not null"), fresh]
        out = parts[0].select(*USER_COLUMNS)
        for part in parts[1:]:
            out = out.unionByName(part.select(*USER_COLUMNS))
        return out


def start_roster_stream(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Apply the change records in the Parquet files of ``folder`` to the warehouse at ``root``, oldest file first."""
    wh = Warehouse(spark, root)
    changes = spark.readStream.schema(CHANGE).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    writer = changes.writeStream.foreachBatch(RosterSink(wh)).option("checkpointLocation", f"{wh.root}/checkpoints/roster")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
