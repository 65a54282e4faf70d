"""The live snapshot and the first message of each snapshot, whatever order messages arrive in.

A message's place is its (partition, offset). Files and micro-batches may bring places in
any order, so no micro-batch decides anything by what came before it. Each one lands its own
rows and a small summary, and summaries of any number of micro-batches combine by place.

Every table is a folder with one ``epoch=N`` folder per micro-batch. A micro-batch replayed
after a restart overwrites its own folder, so each message counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.messages import decode_messages, valid_messages
from fleetlens.functions.timefmt import with_calendar
from fleetlens.sinks.files import read_or_empty

LIVE_MESSAGE = "partition_id int, msg_offset bigint, b_id string, created_at timestamp, lon double, lat double"
FIRST_MESSAGE = LIVE_MESSAGE + ", dow int, time int"
STAMPS = ("b_id string, created_at timestamp, first struct<partition_id:int,msg_offset:bigint>, "
          "last struct<partition_id:int,msg_offset:bigint>, epoch int")
EVENT_TIME = "event_time"
ARRIVAL = "arrival"


def _place() -> F.Column:
    return F.struct("partition_id", "msg_offset")


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- Live snapshot --------------------------------------------------------------------------

def land_live_messages(messages: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep what :func:`read_live_snapshot` needs of every message with a snapshot id.

    ``rows`` holds the messages, sorted by id so that a reader skips other snapshots, and
    ``stamps`` one row per distinct (id, time) of a micro-batch with its first and last place."""
    decoded = decode_messages(messages).where("batch_id IS NOT NULL").withColumnRenamed("batch_id", "b_id")

    def write(batch: DataFrame, epoch: int) -> None:
        rows = f"{state_dir}/rows/epoch={epoch}"
        batch.sortWithinPartitions("b_id").write.mode("overwrite").parquet(rows)
        landed = batch.sparkSession.read.schema(LIVE_MESSAGE).parquet(rows)
        stamps = landed.groupBy("b_id", "created_at").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
        stamps.write.mode("overwrite").parquet(f"{state_dir}/stamps/epoch={epoch}")

    return _start(decoded, write, checkpoint, available_now)


def read_live_snapshot(spark: SparkSession, state_dir: str, policy: str = EVENT_TIME) -> DataFrame:
    """The current snapshot, as a reader who saw every landed message in order of place would hold it.

    * ``event_time``: a message of the held id is added; one of another id whose ``(created_at,
      b_id)`` is greater than that of every held message starts a new snapshot; others are
      ignored. Messages without a time don't count.
    * ``arrival``: any change of id starts a new snapshot.

    Only the current snapshot's rows are read, from the micro-batches that have some."""
    stamps = read_or_empty(spark, f"{state_dir}/stamps", STAMPS)
    if policy == EVENT_TIME:
        stamps = stamps.where("created_at IS NOT NULL")
        current, start = _newest_run(stamps)
    elif policy == ARRIVAL:
        current, start = _final_run(stamps)
    else:
        raise ValueError(f"unknown policy {policy!r}")
    if current is None:
        return spark.createDataFrame([], LIVE_MESSAGE)
    epochs = stamps.where((F.col("b_id") == current) & (F.col("last") >= _literal(start))).select("epoch").distinct()
    rows = spark.read.schema(LIVE_MESSAGE + ", epoch int").parquet(f"{state_dir}/rows")
    rows = rows.where(F.col("epoch").isin([r.epoch for r in epochs.collect()]) & (F.col("b_id") == current) & (_place() >= _literal(start)))
    return (rows.where("created_at IS NOT NULL") if policy == EVENT_TIME else rows).drop("epoch")


FIRST_PLACE = (-1, -1)


def _literal(place) -> F.Column:
    return F.struct(F.lit(place[0]).cast("int").alias("partition_id"), F.lit(place[1]).cast("long").alias("msg_offset"))


def _final_run(stamps: DataFrame) -> tuple[str | None, tuple]:
    """Id of the last message and the place after the last message of any other id."""
    current = stamps.agg(F.max_by("b_id", "last").alias("b_id")).first()["b_id"]
    other = stamps.where(F.col("b_id") != current).agg(F.max("last").alias("at")).first()["at"]
    return current, FIRST_PLACE if other is None else (other["partition_id"], other["msg_offset"] + 1)


def _newest_run(stamps: DataFrame) -> tuple[str | None, tuple]:
    """Id with the greatest ``(created_at, b_id)`` and the place where it took over for good.

    After any message the held snapshot is the one with the greatest stamp so far. The place
    is found backwards: the greatest rival before a known start moves the start to the first
    message that beats it, until the start stays."""
    stamps = stamps.withColumn("stamp", F.struct("created_at", "b_id"))
    top = stamps.agg(F.max("stamp").alias("stamp")).first()["stamp"]
    if top is None:
        return None, FIRST_PLACE
    own, start = F.col("b_id") == top["b_id"], None
    while True:
        rivals = stamps.where(~own) if start is None else stamps.where(~own & (F.col("first") < _literal(start)))
        rival = rivals.agg(F.max("stamp").alias("stamp")).first()["stamp"]
        if rival is None:
            return top["b_id"], FIRST_PLACE
        beats = (F.col("created_at") > F.lit(rival["created_at"])) | ((F.col("created_at") == F.lit(rival["created_at"])) & (F.col("b_id") > rival["b_id"]))
        first = stamps.where(own & beats).agg(F.min("first").alias("at")).first()["at"]
        if first == start:
            return top["b_id"], start
        start = first


# --- First message of each snapshot ------------------------------------------------------------

def land_first_messages(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the first valid message of every snapshot id, with its local weekday and clock time.

    The table is the memory: a micro-batch is reduced to one row per id, and ids that landed
    before give no row, however long ago that was. Only if a message of an earlier place
    arrives later does an id get another row; :func:`read_first_messages` takes the first."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("b_id").agg(F.min_by(F.struct(*batch.columns), _place()).alias("m")).select("m.*").persist()
        try:
            landed = read_or_empty(spark, table, FIRST_MESSAGE + ", epoch int").where(F.col("epoch") != epoch)
            known = landed.join(first.select("b_id"), "b_id", "left_semi").groupBy("b_id").agg(F.min(_place()).alias("landed_at"))
            new = first.join(known, "b_id", "left").where(F.col("landed_at").isNull() | (_place() < F.col("landed_at")))
            with_calendar(new.select(*batch.columns)).write.mode("overwrite").parquet(f"{table}/epoch={epoch}")
        finally:
            first.unpersist()

    return _start(valid_messages(messages).withColumnRenamed("batch_id", "b_id"), write, checkpoint, available_now)


def read_first_messages(spark: SparkSession, table: str) -> DataFrame:
    """One row per snapshot id: its first message and that message's local calendar."""
    landed = read_or_empty(spark, table, FIRST_MESSAGE).select(*[c.split()[0] for c in FIRST_MESSAGE.split(", ")])
    return landed.groupBy("b_id").agg(F.min_by(F.struct(*landed.columns), _place()).alias("m")).select("m.*")
