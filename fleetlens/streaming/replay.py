"""Replay of landed topic records into the observation table, with an account of every micro-batch."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.messages import decode_messages
from fleetlens.session import setting
from fleetlens.sinks.files import read_or_empty
from fleetlens.sources.offset_log import offset_log_stream

PROGRESS = "partition_id bigint, first_offset bigint, last_offset bigint, messages bigint, landed bigint, epoch bigint"


def replay_log(spark: SparkSession, log: str, base: str, limit: int = 3000, stop_after: int | None = None) -> None:
    """Land the log's valid messages in ``base/observations`` until none are left, or about
    ``stop_after`` micro-batches are done. Called again, it goes on where it stopped.

    Each micro-batch writes its rows and, in ``base/progress``, the offsets it took, in folders
    named by its epoch; a repeated epoch overwrites its own."""
    def land(batch: DataFrame, epoch: int) -> None:
        # An empty value decodes like a null one, but keeps its row for the account.
        taken = decode_messages(batch.withColumn("value", F.coalesce("value", F.lit(b"")))).persist()
        valid = F.col("batch_id").isNotNull() & F.col("created_at").isNotNull()
        try:
            taken.where(valid).write.mode("overwrite").parquet(f"{base}/observations/epoch={epoch}")
            account = taken.groupBy("partition_id").agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
                                                        F.count(F.lit(1)).alias("messages"), F.count_if(valid).alias("landed"))
            account.coalesce(1).write.mode("overwrite").parquet(f"{base}/progress/epoch={epoch}")
        finally:
            taken.unpersist()

    # The only shuffle is that of the account, a row for each topic partition.
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        query = (offset_log_stream(spark, log, f"{base}/progress", limit).writeStream.foreachBatch(land)
                 .option("checkpointLocation", f"{base}/_checkpoint").start())
    try:
        if stop_after is None:
            query.processAllAvailable()
        else:
            while query.isActive and not query.exception() and len(query.recentProgress) < stop_after and not _idle(query):
                time.sleep(0.1)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()


def _idle(query) -> bool:
    return bool(query.lastProgress) and not query.status["isDataAvailable"] and not query.status["isTriggerActive"]


def read_progress(spark: SparkSession, base: str) -> DataFrame:
    """Offsets, messages and landed messages of each micro-batch and topic partition."""
    return read_or_empty(spark, f"{base}/progress", PROGRESS).select("epoch", "partition_id", "first_offset", "last_offset", "messages", "landed")
