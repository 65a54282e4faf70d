"""Snapshot-level operators: newest snapshot, distinct snapshots, timeline slices.

A snapshot is the set of points one poll returned; its rows share a batch id
and (usually) one timestamp. Points carry no vehicle identity, so equal rows
are separate taxis and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timefmt import LOCAL_OFFSET, minute_label, minute_window, to_local, with_calendar


def newest_snapshot_id(obs: DataFrame) -> DataFrame:
    """One row ``batch_id, created_at`` of the newest observation.

    Ties on ``created_at`` go to the greater batch id; an empty input gives no
    rows. Planned as a top-1 per partition followed by a single merge, so no
    full sort or shuffle of the observations happens.
    """
    return (obs.select("batch_id", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("batch_id").desc()).limit(1))


def latest_snapshot(obs: DataFrame) -> DataFrame:
    """Every row whose batch id is that of the newest observation, whatever its time.

    The one-row newest id is broadcast into a left-semi join, so the
    observations stay where they are.
    """
    newest = newest_snapshot_id(obs).select("batch_id")
    return obs.join(F.broadcast(newest), "batch_id", "left_semi")


def newest_snapshot_key(obs: DataFrame):
    """``(batch_id, created_at)`` of the newest observation, computed now, or ``None``.

    The greatest ``created_at`` costs a one-column scan; the tie-break on batch
    id is a pushed-down equality filter, so only row groups whose statistics
    can hold that instant are read. Both results are single values.
    """
    newest = obs.agg(F.max("created_at").alias("t")).first()["t"]
    if newest is None:
        return None
    batch_id = (obs.where(F.col("created_at") == F.lit(newest))
                .agg(F.max("batch_id").alias("b")).first()["b"])
    return batch_id, newest


def newest_snapshot_rows(obs: DataFrame) -> DataFrame:
    """Rows of the newest snapshot's batch id, selected with a literal filter that
    reaches the Parquet reader (empty when there are no rows)."""
    key = newest_snapshot_key(obs)
    if key is None:
        return obs.where(F.lit(False))
    return obs.where(F.col("batch_id") == F.lit(key[0]))


def distinct_snapshots(obs: DataFrame) -> DataFrame:
    """Distinct ``(batch_id, created_at)`` pairs (partial aggregation before the shuffle)."""
    return obs.select("batch_id", "created_at").distinct()


def snapshot_calendar(obs: DataFrame, tz: str = LOCAL_OFFSET) -> DataFrame:
    """``batch_id, created_at, dow, time`` for each distinct snapshot; ``created_at`` is not shifted."""
    return with_calendar(distinct_snapshots(obs), "created_at", tz) \
        .select("batch_id", "created_at", "dow", "time")


def timeline_slice(obs: DataFrame, minute: int = 1439, as_of: str = "2024-04-30") -> DataFrame:
    """Rows observed in ``[t, t + 1 min)``, ``t`` = midnight before ``as_of`` plus ``minute`` (UTC).

    The bounds are literals, so the filter reaches the Parquet reader.
    """
    lo, hi = minute_window(as_of, minute)
    return obs.where((F.col("created_at") >= F.lit(lo).cast("timestamp"))
                     & (F.col("created_at") < F.lit(hi).cast("timestamp")))


def snapshot_time_labels(obs: DataFrame, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Local display labels per snapshot: ``HHmm - dd/MM/yyyy``, minute of day, ``HH:MM``, dates."""
    local = to_local("created_at", tz)
    minute_index = (F.hour(local) * 60 + F.minute(local)).cast("int")
    return (distinct_snapshots(obs)
            .select("batch_id", "created_at",
                    F.date_format(local, "HHmm - dd/MM/yyyy").alias("label"),
                    minute_index.alias("minute_index"),
                    minute_label(minute_index).alias("minute_label"),
                    F.to_date(local).alias("local_date"),
                    F.date_sub(F.to_date(local), 1).alias("yesterday")))


def local_day_bounds(day: str, tz: str = LOCAL_OFFSET) -> tuple[str, str]:
    """UTC bounds ``[start, end)`` of the local calendar day ``day`` at a fixed offset."""
    import datetime as dt
    sign = -1 if tz.startswith("-") else 1
    hh, mm = tz.lstrip("+-").split(":")
    offset = dt.timedelta(hours=int(hh), minutes=int(mm)) * sign
    start = dt.datetime.combine(dt.date.fromisoformat(day), dt.time()) - offset
    return start.isoformat(sep=" "), (start + dt.timedelta(days=1)).isoformat(sep=" ")


def minute_buckets(obs: DataFrame, day: str = "2024-04-30", tz: str = LOCAL_OFFSET) -> DataFrame:
    """Every playback frame of one local day: positions grouped by local ``HHmm``.

    The day is turned into UTC bounds first so the scan is pruned; each group
    is one minute of one day, i.e. about one snapshot.
    """
    lo, hi = local_day_bounds(day, tz)
    rows = obs.where((F.col("created_at") >= F.lit(lo).cast("timestamp"))
                     & (F.col("created_at") < F.lit(hi).cast("timestamp"))
                     & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return (rows.groupBy(F.date_format(to_local("created_at", tz), "HHmm").alias("hhmm"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sort_array(F.collect_list(F.struct("lon", "lat"))).alias("positions")))


def poll_gaps(obs: DataFrame, max_gap_seconds: int = 90) -> DataFrame:
    """Gaps in the poller's record: consecutive snapshot times more than
    ``max_gap_seconds`` apart (``previous_at, created_at, gap_seconds``).

    Snapshot times are distinct ``created_at`` values. Each UTC day is ordered
    on its own (a window per day, never one global window), and the first time
    of a day is paired with the last time of the nearest earlier day from the
    per-day bounds (one row per day).
    """
    times = obs.select("created_at").distinct().withColumn("day", F.to_date("created_at"))
    from pyspark.sql import Window
    within = (times.withColumn("previous_at", F.lag("created_at").over(Window.partitionBy("day")
                                                                        .orderBy("created_at")))
              .where(F.col("previous_at").isNotNull()).select("previous_at", "created_at"))
    days = times.groupBy("day").agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    nearest = (days.withColumn("previous_at", F.lag("last_at").over(Window.orderBy("day")))
               .where(F.col("previous_at").isNotNull())
               .select("previous_at", F.col("first_at").alias("created_at")))
    pairs = within.unionByName(nearest)
    gap = (F.unix_micros("created_at") - F.unix_micros("previous_at")) / 1_000_000
    return pairs.select("previous_at", "created_at", gap.alias("gap_seconds")).where(F.col("gap_seconds") > max_gap_seconds)


def reconcile_observations(table: DataFrame, topic: DataFrame) -> DataFrame:
    """Per poll, how many observations two sinks hold and how many only one of them holds.

    Both sides are ``batch_id, created_at, lon, lat`` rows; a position missing either
    coordinate is no position, and all of these are equal. Equal observations pair off
    one to one, so a message sent twice leaves one over on the topic side.
    """
    position = [F.when(F.col(other).isNotNull(), F.col(c)).alias(c) for c, other in (("lon", "lat"), ("lat", "lon"))]
    sides = [side.select("batch_id", "created_at", *position, F.lit(a).alias("in_table"), F.lit(b).alias("in_topic"))
             for side, a, b in ((table, 1, 0), (topic, 0, 1))]
    equal = sides[0].union(sides[1]).groupBy("batch_id", "created_at", "lon", "lat").agg(
        F.sum("in_table").alias("a"), F.sum("in_topic").alias("b"))
    return equal.groupBy("batch_id", "created_at").agg(
        F.sum("a").alias("table_points"), F.sum("b").alias("topic_points"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("only_table"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("only_topic"))
