"""Session settings and the shared work folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows travel to and from Python workers in batches of about this size.
BATCH_BYTES = 4 << 20

# Settings every job relies on: UTC session clock (all stored instants are UTC),
# adaptive execution with skew-join splitting (one snapshot id may hold a large
# share of all rows) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "fleetlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: stored instants are UTC, and time bounds,
    local-time shifts and date partitions are computed against that clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Hold one setting of the session at ``value``, then restore it. Actions and streams
    started meanwhile follow it; a stream keeps it for as long as it runs."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run the actions of ``job(docs, ...)`` with small Arrow batches.

    A batch lies several times in the memory of an executor and its Python worker, and
    ten thousand rows, Spark's own bound, may be long texts."""
    @wraps(job)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
            return job(docs, *args, **options)
    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder. On a cluster that
    would scatter rows over the executors' own disks, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="fleetlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetlens-work/{job}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The count runs on the (small, already materialised) side itself; above the
    bound the plain DataFrame is returned and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path



def materialize(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint root and return it read back.

    One job computes and stores the rows, and the returned DataFrame has no
    lineage beyond the stored files, so an executor lost later never forces
    a recomputation of what came before. ``rows_per_file`` bounds the files (0: no bound).
    """
    path = work_folder(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)
