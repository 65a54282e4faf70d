"""Jobs that keep derived tables current: snapshot counts, outline history and map grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.messages import decode_messages
from fleetlens.operators import outlines as O
from fleetlens.operators import pyramid as P
from fleetlens.operators.districts import snapshot_district_counts
from fleetlens.plans.batch import district_index
from fleetlens.session import materialize, work_folder
from fleetlens.sinks.files import read_or_empty
from fleetlens.sources.tables import (DISTRICT_RESPONSES, DISTRICTS, TOPIC_HISTORY, district_shapes, last_modified, observation_rows, observations,
                                      points, read_table, table_path)
from fleetlens.streaming.sources import landed_message_stream

COUNTS = "batch_id string, name string, count bigint, until timestamp"


# --- Snapshot counts ------------------------------------------------------------------------

def read_snapshot_counts(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot count table kept by :func:`extend_snapshot_counts`."""
    return read_or_empty(spark, table, COUNTS).groupBy("batch_id", "name").agg(F.sum("count").alias("count"))


def extend_snapshot_counts(rows: DataFrame, index: DataFrame, table: str, until: dt.datetime | None = None) -> DataFrame:
    """Count the observations between the last run's end and ``until`` (the newest one if not
    given) and add them to ``table``; returns ``batch_id, name, old_count, new_count`` of the counts that grew.

    ``rows`` holds ``created_at`` and the point's text. Each run adds a folder named by its end;
    rows before the last end are not even parsed. Repeating a run that failed overwrites its folder."""
    spark = rows.sparkSession
    done = read_or_empty(spark, table, COUNTS).agg(F.max("until").alias("until")).first()["until"]
    if until is None:
        newest = rows.agg(F.max("created_at").alias("t")).first()["t"]
        until = newest and newest + dt.timedelta(microseconds=1)
    new = rows if done is None else rows.where(F.col("created_at") >= F.lit(done))
    new = new.where(F.col("created_at") < F.lit(until)) if until else new.limit(0)
    counted = snapshot_district_counts(points(new).select("batch_id", "lon", "lat"), index)
    if until is not None and (done is None or until > done):
        folder = f"{table}/until={until.isoformat(sep=' ').replace(':', '%3A')}"
        counted.write.mode("overwrite").parquet(folder)
        counted = spark.read.parquet(folder)
    earlier = read_or_empty(spark, table, COUNTS).where(F.col("until") < F.lit(until)) if done else spark.createDataFrame([], COUNTS)
    held = earlier.groupBy("batch_id", "name").agg(F.sum("count").alias("old_count"))
    old = F.coalesce("old_count", F.lit(0))
    return counted.join(held, ["batch_id", "name"], "left").select("batch_id", "name", old.alias("old_count"), (old + F.col("count")).alias("new_count"))


def snapshot_counts_increment(spark: SparkSession, data_dir: str, since: str = "2024-04-10T00:00:00", table: str | None = None) -> DataFrame:
    """Bring the snapshot count table from its state at ``since`` (UTC) up to date; returns the counts that grew."""
    rows, index = observation_rows(spark, data_dir), district_index(spark, data_dir)
    table = table or work_folder(spark, "snapshot_counts")
    extend_snapshot_counts(rows, index, table, dt.datetime.fromisoformat(since))
    return extend_snapshot_counts(rows, index, table)


# --- Outline history -----------------------------------------------------------------------

def district_outline_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every outline each district has had, with the observations made inside it while it was valid."""
    history = O.history_of(district_shapes(spark, data_dir), read_table(spark, data_dir, DISTRICT_RESPONSES))
    out = table or work_folder(spark, "outline_history")
    history.write.parquet(out)
    made = O.assign_valid_districts(observations(spark, data_dir).select("created_at", "lon", "lat"), O.index_history(history), "created_at")
    counts = made.groupBy("name", "version").agg(F.count(F.lit(1)).alias("observations"))
    return spark.read.parquet(out).join(counts, ["name", "version"], "left").select(
        "name", "version", "valid_from", "valid_to", "geometry", F.coalesce("observations", F.lit(0)).alias("observations"))


class CurrentOutlines:
    """Grid index of the outline history, built again when newer feed answers have landed."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir, self.seen, self.held = spark, data_dir, None, None

    def index(self) -> DataFrame:
        seen = [last_modified(self.spark, table_path(self.data_dir, t)) for t in (DISTRICTS, DISTRICT_RESPONSES)]
        if seen != self.seen:
            responses = read_table(self.spark, self.data_dir, DISTRICT_RESPONSES)
            self.held, self.seen = O.index_history(O.history_of(district_shapes(self.spark, self.data_dir), responses)), seen
        return self.held


def count_under_current_outlines(messages: DataFrame, outlines: CurrentOutlines, table: str, checkpoint: str, available_now: bool = True):
    """Count streamed messages per snapshot and district under the outlines in force when they arrived.

    Each micro-batch looks for new feed answers first, so a refresh needs no restart. A
    message's own arrival time picks the outline, so replays and late messages count alike."""
    def write(batch: DataFrame, epoch: int) -> None:
        arrived = decode_messages(batch, "broker_ts").where("batch_id IS NOT NULL").select("batch_id", "broker_ts", "lon", "lat")
        found = O.assign_valid_districts(arrived, outlines.index(), "broker_ts")
        found.groupBy("batch_id", "name").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_refreshed_districts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Messages of the older topic records per snapshot and district, each under the outlines of its time."""
    base = warehouse or work_folder(spark, "stream_refreshed_districts")
    stream = landed_message_stream(spark, data_dir, f"{TOPIC_HISTORY}*.parquet", partition_type="bigint")
    count_under_current_outlines(stream, CurrentOutlines(spark, data_dir), f"{base}/counts", f"{base}/_checkpoint").awaitTermination()
    counts = read_or_empty(spark, f"{base}/counts", "batch_id string, name string, count bigint")
    return counts.groupBy("batch_id", "name").agg(F.sum("count").alias("count"))


# --- Map grids ---------------------------------------------------------------------------------

def heatmap_levels(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Density of all observed positions for every map zoom, stored by level and area."""
    folder = P.write_levels(P.heatmap_levels(observations(spark, data_dir)), out or work_folder(spark, "heatmap_levels"))
    return spark.read.parquet(folder).select("level", "cell_x", "cell_y", "points", "weight")


def hotspot_regions(spark: SparkSession, data_dir: str, times_mean: int = 4) -> DataFrame:
    """Areas where taxis gather: touching dense grid cells as one region, whatever its shape."""
    return P.hotspot_regions(observations(spark, data_dir), times_mean)
