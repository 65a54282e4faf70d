"""District-level counts and district table maintenance.

All counts follow a spatial join from :mod:`fleetlens.operators.spatial` and a
``groupBy`` that Spark runs as a partial (map-side) count followed by a final
count, so a snapshot or district holding a large share of the rows costs one
partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import bounds, multipolygon_geojson
from fleetlens.functions.timefmt import LOCAL_OFFSET, to_local
from fleetlens.operators.snapshots import distinct_snapshots, latest_snapshot, timeline_slice
from fleetlens.operators.spatial import CONTAINS, COVERS, assign_districts


def rank_districts(counts: DataFrame) -> DataFrame:
    """Largest count first; equal counts by district name."""
    return counts.orderBy(F.col("taxi_count").desc(), F.col("district").asc())


def district_counts(pts: DataFrame, index: DataFrame, mode: str = CONTAINS) -> DataFrame:
    """``district, taxi_count`` over the given point rows; empty districts are absent."""
    return (assign_districts(pts, index, mode).groupBy(F.col("name").alias("district"))
            .agg(F.count(F.lit(1)).alias("taxi_count")))


def latest_district_counts(obs: DataFrame, index: DataFrame) -> DataFrame:
    """How many taxis of the newest snapshot lie strictly inside each district, largest first."""
    return rank_districts(district_counts(latest_snapshot(obs), index, CONTAINS))


def district_counts_with_calendar(latest: DataFrame, index: DataFrame, districts: DataFrame | None = None,
                                  time_of: str = "snapshot") -> DataFrame:
    """Per district of the given (newest) snapshot rows, boundary points included,
    with a weekday and ``HH:mm:ss`` clock time (UTC, no zone shift).

    ``time_of='snapshot'`` takes the greatest time of the district's counted
    rows; ``time_of='district'`` takes the district's own insert time from
    ``districts`` (``name, created_at``).
    """
    counted = (assign_districts(latest, index, COVERS)
               .groupBy(F.col("name").alias("district"))
               .agg(F.count(F.lit(1)).alias("taxi_count"), F.max("created_at").alias("created_at")))
    if time_of == "district":
        own = districts.select(F.col("name").alias("district"), F.col("created_at").alias("district_at"))
        counted = counted.join(own, "district").select("district", "taxi_count",
                                                       F.col("district_at").alias("created_at"))
    elif time_of != "snapshot":
        raise ValueError(f"unknown time_of {time_of!r}")
    return rank_districts(counted.select(
        "district", "taxi_count", "created_at",
        F.dayofweek("created_at").cast("int").alias("dow"),
        F.date_format("created_at", "HH:mm:ss").alias("time")))


def snapshot_district_counts(obs: DataFrame, index: DataFrame) -> DataFrame:
    """``batch_id, name, count`` for every snapshot id in history (strict containment)."""
    return (assign_districts(obs, index, CONTAINS).groupBy("batch_id", "name")
            .agg(F.count(F.lit(1)).alias("count")))


def snapshot_time_district_counts(obs: DataFrame, index: DataFrame) -> DataFrame:
    """``batch_id, created_at, name, count`` per poll: a batch id kept across
    several polls is counted separately for each of its times."""
    return (assign_districts(obs, index, CONTAINS).groupBy("batch_id", "created_at", "name")
            .agg(F.count(F.lit(1)).alias("count")))


def windowed_district_counts(obs: DataFrame, index: DataFrame, window: str = "15 seconds") -> DataFrame:
    """Points per district in tumbling, epoch-aligned event-time windows ``[start, start + w)``."""
    return (assign_districts(obs, index, CONTAINS)
            .groupBy(F.window("created_at", window).alias("w"), "name")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "name", "count"))


def district_counts_at_minute(obs: DataFrame, index: DataFrame, minute: int = 1439,
                              as_of: str = "2024-04-30") -> DataFrame:
    """Taxis per district among rows observed during one timeline minute."""
    return district_counts(timeline_slice(obs, minute, as_of), index, CONTAINS)


def district_hourly_profile(obs: DataFrame, index: DataFrame, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Mean taxis per snapshot for each (district, local weekday, local hour).

    Snapshots are distinct ``(batch_id, created_at)`` pairs; snapshots with no
    taxi in a district count as zero through the per-slot denominator.
    """
    local = to_local("created_at", tz)
    slot = [F.dayofweek(local).cast("int").alias("dow"), F.hour(local).cast("int").alias("hour")]
    snaps = distinct_snapshots(obs).groupBy(*slot).agg(F.count(F.lit(1)).alias("snapshots"))
    inside = (assign_districts(obs, index, CONTAINS).groupBy("name", *slot)
              .agg(F.count(F.lit(1)).alias("taxis")))
    return (inside.join(snaps, ["dow", "hour"])
            .select("name", "dow", "hour", "snapshots",
                    (F.col("taxis") / F.col("snapshots")).alias("avg_taxis")))


def map_districts(shapes: DataFrame) -> DataFrame:
    """One GeoJSON feature per district with its label point at the bounding-box midpoint."""
    b = bounds(F.col("geometry"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("name").alias("id"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry")))
    return (shapes.where(F.col("geometry").isNotNull())
            .select("name", ((b["min_lon"] + b["max_lon"]) / 2).alias("center_lon"),
                    ((b["min_lat"] + b["max_lat"]) / 2).alias("center_lat"),
                    feature.alias("feature")))


def district_centers_geojson(shapes: DataFrame) -> DataFrame:
    """Label point and outline of each district as a GeoJSON ``GeometryCollection``."""
    b = bounds(F.col("geometry"))
    centre = F.to_json(F.struct(F.lit("Point").alias("type"), F.array(
        (b["min_lon"] + b["max_lon"]) / 2, (b["min_lat"] + b["max_lat"]) / 2).alias("coordinates")))
    return shapes.where(F.col("geometry").isNotNull()).select(
        "name", F.concat(F.lit('{"type":"GeometryCollection","geometries":['), centre, F.lit(","),
                         multipolygon_geojson(F.col("geometry")), F.lit("]}")).alias("geojson"))


def refresh_districts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply feed entries to the district table: insert new names, replace the
    geometry of known names and keep their first ``created_at``; never delete.

    ``current`` is ``name, created_at, geometry``; ``updates`` is
    ``fetched_at, position, name, geometry`` with invalid geometry already null.
    The last valid entry per name (by fetch time, then list position) wins; a
    new name takes the fetch time of its first valid entry as ``created_at``.
    """
    valid = updates.where(F.col("geometry").isNotNull())
    order = F.struct("fetched_at", "position")
    latest = valid.groupBy("name").agg(
        F.max_by("geometry", order).alias("new_geometry"),
        F.min("fetched_at").alias("first_seen"))
    merged = current.join(latest, "name", "full_outer")
    return merged.select(
        "name",
        F.coalesce(F.col("created_at"), F.col("first_seen")).alias("created_at"),
        F.when(F.col("new_geometry").isNotNull(), F.col("new_geometry"))
        .otherwise(F.col("geometry")).alias("geometry"))


def changed_outlines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Districts of ``new`` that ``old`` lacks or holds with another outline."""
    before = old.select("name", F.col("geometry").alias("before"))
    return new.join(before, "name", "left").where(~F.col("geometry").eqNullSafe(F.col("before"))).drop("before")


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``batch_id, name, old_count, new_count`` where two snapshot count tables differ."""
    zero = F.lit(0).cast("long")
    both = (old.select("batch_id", "name", F.col("count").alias("old_count"), zero.alias("new_count"))
            .union(new.select("batch_id", "name", zero, "count")))
    return (both.groupBy("batch_id", "name").agg(F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))
            .where("old_count <> new_count"))


def apply_count_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot count table after ``changes``; counts that fall to zero are gone."""
    moved = changes.select("batch_id", "name", (F.col("new_count") - F.col("old_count")).alias("count"))
    return (counts.select("batch_id", "name", "count").union(moved).groupBy("batch_id", "name")
            .agg(F.sum("count").alias("count")).where("count > 0"))


def weekly_slot(created_at: str, tz: str = LOCAL_OFFSET) -> list[Column]:
    """Local weekday and hour."""
    local = to_local(created_at, tz)
    return [F.dayofweek(local).cast("int").alias("dow"), F.hour(local).cast("int").alias("hour")]


def fit_availability(names: DataFrame, polls: DataFrame, counts: DataFrame, weekday_polls: int = 240) -> DataFrame:
    """Forecast model ``name, dow, hour, predicted``: expected taxis of each district in
    each of the week's 168 local hours.

    A slot's own mean is drawn towards the district's mean at that hour on any day, which
    weighs as much as ``weekday_polls`` polls. Hours never polled take the district's
    overall mean, and districts never occupied are expected to stay empty.
    """
    slots = polls.groupBy(*weekly_slot("created_at")).agg(F.count(F.lit(1)).alias("polls"))
    taxis = counts.groupBy("name", *weekly_slot("created_at")).agg(F.sum("count").alias("taxis"))
    week = (names.select("name", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("dow"))
            .select("name", "dow", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    week = week.join(slots, ["dow", "hour"], "left").join(taxis, ["name", "dow", "hour"], "left").fillna(0, ["polls", "taxis"])

    def mean(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        return F.try_divide(F.sum("taxis").over(over), F.sum("polls").over(over))

    usual = F.coalesce(mean("name", "hour"), mean("name"), F.lit(0.0))
    return week.withColumn("usual", usual).select("name", "dow", "hour", (
        (F.col("taxis") + weekday_polls * F.col("usual")) / (F.col("polls") + weekday_polls)).alias("predicted"))


def forecast_availability(polls: DataFrame, model: DataFrame) -> DataFrame:
    """``batch_id, created_at, name, predicted`` for every poll and district of the model."""
    return (polls.select("batch_id", "created_at", *weekly_slot("created_at")).join(model, ["dow", "hour"])
            .select("batch_id", "created_at", "name", "predicted"))
