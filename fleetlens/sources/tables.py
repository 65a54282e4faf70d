"""Readers for the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select only the columns a job needs, so the scan's ``ReadSchema`` is
pruned and filters on ``created_at`` reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import point_from_wkt, multipolygon_from_wkt
from fleetlens.session import use_utc

OBSERVATIONS = "taxi_points"
DISTRICTS = "districts"
MESSAGES = "feed_messages"
TOPIC_HISTORY = "topic_history"
FEED_PAGES = "feed_pages"
ARCHIVE_LINES = "archive_lines"
DISTRICT_RESPONSES = "district_responses"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def last_modified(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of the files under ``path`` (0 when absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    files = fs.listFiles(hpath, True)
    newest = 0
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return newest


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation rows: ``id, created_at, batch_id, location`` (WKT point)."""
    return read_table(spark, data_dir, OBSERVATIONS).select("id", "batch_id", "created_at", "location")


def points(obs: DataFrame) -> DataFrame:
    """Observations with the WKT point replaced by ``lon``, ``lat`` doubles (null when absent)."""
    cols = [c for c in obs.columns if c != "location"]
    # ``stack(1, ...)`` emits the parsed pair once per row as new columns, so
    # later filters and grid keys refer to them instead of repeating the parse.
    parsed = obs.select(*cols, point_from_wkt(F.col("location")).alias("_pt"))
    return parsed.selectExpr(*[f"`{c}`" for c in cols], "stack(1, _pt.lon, _pt.lat) AS (lon, lat)")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, batch_id, created_at, lon, lat`` for every stored observation."""
    return points(observation_rows(spark, data_dir))


def district_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DISTRICTS).select("name", "created_at", "location")


def district_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, created_at, geometry`` with the WKT multipolygon parsed to nested arrays."""
    d = district_rows(spark, data_dir)
    return d.select("name", "created_at", multipolygon_from_wkt(F.col("location")).alias("geometry"))


def union_observations(*frames: DataFrame) -> DataFrame:
    """Concatenate observation frames by column name, keeping duplicates (each row is a taxi).
    Columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
