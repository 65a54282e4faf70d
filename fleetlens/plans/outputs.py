"""Jobs that land observations in the table, the topic and the daily archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import double_text
from fleetlens.functions.messages import encode_observation
from fleetlens.functions.timefmt import LOCAL_OFFSET, iso_text, to_local
from fleetlens.operators.pyramid import hilbert_key
from fleetlens.session import work_folder
from fleetlens.sinks.files import replace_partitions, write_named_files
from fleetlens.sources import feeds as F_
from fleetlens.sources.tables import FEED_PAGES, observations, read_table


# Cells a degree of the curve that orders stored observations.
CURVE_CELLS = 1024.0


def observation_message(df: DataFrame) -> F.Column:
    """The JSON message the poller publishes for one observation row."""
    return encode_observation(F.col("batch_id"), iso_text(F.col("created_at")), F.col("lon"), F.col("lat"))


def archive_line(df: DataFrame) -> F.Column:
    """``b_id,created_at,lon,lat`` with ``null`` for a missing position."""
    def coord(c):
        return F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), double_text(F.col(c))) \
            .otherwise(F.lit("null"))
    return F.concat_ws(",", F.col("batch_id"), iso_text(F.col("created_at")), coord("lon"), coord("lat"))


def archive_date(tz: str = LOCAL_OFFSET) -> F.Column:
    """Local ``yy-MM-dd`` date that names the archive file of a row."""
    return F.date_format(to_local(F.col("created_at"), tz), "yy-MM-dd")


def write_daily_archive(df: DataFrame, folder: str, tz: str = LOCAL_OFFSET) -> str:
    """Write one headerless ``taxi_availability_yy-MM-dd.csv`` per local date into ``folder``."""
    name = F.concat(F.lit("taxi_availability_"), archive_date(tz), F.lit(".csv"))
    return write_named_files(df.select(name.alias("file"), archive_line(df).alias("line")), folder, "file")


def publish_messages(df: DataFrame, folder: str, kafka: dict[str, str] | None = None) -> None:
    """One JSON message per row: to the topic with ``kafka`` options, else to text files."""
    values = df.select(observation_message(df).alias("value"))
    if kafka:
        values.write.format("kafka").options(**kafka).save()
    else:
        values.write.mode("append").text(folder)


def observation_publish(spark: SparkSession, data_dir: str, out: str | None = None,
                        kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish every stored observation as the poller's JSON message; returns ``id, value``."""
    rows = observations(spark, data_dir).select("id", "batch_id", "created_at", "lon", "lat")
    result = rows.select("id", observation_message(rows).alias("value"))
    folder = out or work_folder(spark, "observation_publish")
    if kafka:
        result.select("value").write.format("kafka").options(**kafka).save()
    result.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def daily_csv_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every stored observation into the archive file of its local date; returns each row's date and line."""
    rows = observations(spark, data_dir).select("id", "batch_id", "created_at", "lon", "lat")
    write_daily_archive(rows, out or work_folder(spark, "daily_csv_archive"))
    return rows.select("id", archive_date().alias("file_date"), archive_line(rows).alias("line"))


def observation_table_build(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Columnar observation store: flat coordinates, Parquet partitioned by UTC day.

    Within a day rows lie along a space-filling curve, so each file covers a small area and
    :func:`observations_in_view` skips the others. Rerunning replaces exactly the days present
    in the input (dynamic partition overwrite) and never duplicates them.
    """
    rows = observations(spark, data_dir).select(
        "id", "batch_id", "created_at", "lon", "lat", F.to_date("created_at").alias("day"))
    place = hilbert_key(F.floor((F.col("lon") + 180) * CURVE_CELLS), F.floor((F.col("lat") + 90) * CURVE_CELLS))
    folder = store or work_folder(spark, "observation_store")
    replace_partitions(rows.withColumn("place", place).repartitionByRange("day", "place"), folder, ["day"], ["place"])
    return spark.read.parquet(folder).select("id", "batch_id", "created_at", "lon", "lat", "day")


def observations_in_view(store: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Stored observations inside a rectangle, bounds included. The bounds reach the Parquet reader,
    which skips files and row groups that lie elsewhere."""
    return store.where(F.col("lon").between(west, east) & F.col("lat").between(south, north))


def feed_poll_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     kafka: dict[str, str] | None = None) -> DataFrame:
    """Turn landed feed pages into snapshots and land them everywhere the poller did.

    Each poll is assembled from its kept pages and its points stamped with the
    poll id and time; all polls are written to the observation table in one
    write, then published as JSON messages, written as daily archive lines
    and the truncated polls recorded.
    """
    base = warehouse or work_folder(spark, "feed_poll_ingest")
    stamped = F_.stamp_snapshots(read_table(spark, data_dir, FEED_PAGES)).select(
        F.expr("uuid()").alias("id"), "batch_id", "created_at", "lon", "lat", "truncated")
    table = f"{base}/observations"
    (stamped.withColumn("day", F.to_date("created_at")).sortWithinPartitions("day")
     .write.mode("append").partitionBy("day").parquet(table))
    landed = spark.read.parquet(table).select("id", "batch_id", "created_at", "lon", "lat", "truncated")
    publish_messages(landed, f"{base}/topic", kafka)
    write_daily_archive(landed, f"{base}/archive")
    landed.where("truncated").select("batch_id", "created_at").distinct() \
        .write.mode("append").parquet(f"{base}/truncated_polls")
    return landed
