"""Batch jobs over a data folder holding the stored tables.

Every job takes the session and the folder of its input tables; jobs that
write take their output folder as an argument and otherwise use a new folder
under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import bounds, in_service_area, point_to_wkt, ring_count
from fleetlens.functions.messages import valid_messages
from fleetlens.functions.timefmt import iso_text
from fleetlens.operators import districts as D
from fleetlens.operators import hotspots as H
from fleetlens.operators import snapshots as S
from fleetlens.operators.spatial import CONTAINS, COVERS, assign_districts, build_district_index, flag_covered
from fleetlens.session import materialize, work_folder
from fleetlens.sinks.files import append_table, read_or_empty, write_json_records
from fleetlens.sources import feeds as F_
from fleetlens.sources.tables import (DISTRICT_RESPONSES, DISTRICTS, FEED_PAGES, MESSAGES, district_shapes,
                                      last_modified, observation_rows, observations, points, read_table,
                                      table_path)

CALENDAR_SCHEMA = "batch_id string, created_at timestamp, dow int, time int"


_INDEXES: dict[tuple[int, str, int], DataFrame] = {}


def district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid index of the stored district outlines.

    The index is materialised when built and reused by later jobs of the same
    session while the district table is unchanged (it changes once a day, not
    per query); a newer district table builds a new index.
    """
    key = (id(spark.sparkContext), data_dir.rstrip("/"), last_modified(spark, table_path(data_dir, DISTRICTS)))
    if key not in _INDEXES:
        _INDEXES[key] = build_district_index(district_shapes(spark, data_dir))
    return _INDEXES[key]


def district_taxi_availability(spark: SparkSession, data_dir: str, json_out: str | None = None) -> DataFrame:
    """How many taxis are in each district now.

    Counts the newest snapshot's points strictly inside each district, largest
    first, emits one JSON object per row in that order to ``json_out`` and
    returns the ranked ``district, taxi_count`` rows read back from it.
    """
    latest = points(S.newest_snapshot_rows(observation_rows(spark, data_dir)))
    counts = D.rank_districts(D.district_counts(latest, district_index(spark, data_dir), CONTAINS))
    out = json_out or work_folder(spark, "district_taxi_availability")
    write_json_records(counts, out)
    return D.rank_districts(spark.read.schema("district string, taxi_count bigint").json(out))


# --- Snapshots and timeline -------------------------------------------------

def newest_snapshot_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch id and time of the most recent observation (ties: greater batch id)."""
    return S.newest_snapshot_id(observation_rows(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observations of the newest snapshot, chosen by batch id."""
    return points(S.newest_snapshot_rows(observation_rows(spark, data_dir))).select(
        "id", "batch_id", "created_at", "lon", "lat")


def distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(batch_id, created_at)`` pairs."""
    return S.distinct_snapshots(observation_rows(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str, max_gap_seconds: int = 90) -> DataFrame:
    """Where the once-a-minute poller missed polls: snapshot times more than 90 s apart."""
    return S.poll_gaps(observation_rows(spark, data_dir), max_gap_seconds)


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which observations of each poll reached only the table or only the topic.

    The topic keeps a limited time; table rows from before its earliest message are left out.
    """
    topic = materialize(valid_messages(read_table(spark, data_dir, MESSAGES)).drop("partition_id", "msg_offset"), "topic-observations")
    earliest = topic.agg(F.unix_micros(F.min("created_at"))).first()[0]
    table = observation_rows(spark, data_dir)
    if earliest is not None:
        table = table.where(F.col("created_at") >= F.timestamp_micros(F.lit(earliest)))
    return S.reconcile_observations(points(table), topic)


def point_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with ``lon``, ``lat`` parsed from its point text."""
    return observations(spark, data_dir).select("id", "batch_id", "created_at", "lon", "lat")


def bbox_filter(spark: SparkSession, data_dir: str, west: float = 103.51461, south: float = 1.099306,
                east: float = 104.162353, north: float = 1.587878) -> DataFrame:
    """Observations inside the map's service rectangle, bounds included."""
    o = observations(spark, data_dir)
    return o.where(in_service_area(F.col("lon"), F.col("lat"), west, south, east, north)).select("id", "lon", "lat")


def taxi_by_time(spark: SparkSession, data_dir: str, minute: int = 1439, as_of: str = "2024-04-30",
                 json_out: str | None = None) -> DataFrame:
    """Timeline endpoint: every taxi observed during one minute of the day before ``as_of``.

    Also writes the endpoint's JSON document ``{data, message, sent_at}``.
    """
    rows = S.timeline_slice(observations(spark, data_dir), minute, as_of).select(
        "id", F.col("batch_id").alias("b_id"), "created_at", "lon", "lat")
    out = json_out or work_folder(spark, "taxi_by_time")
    timeline_envelope(rows).write.mode("errorifexists").text(out)
    return rows


def timeline_envelope(rows: DataFrame) -> DataFrame:
    """One row ``json``: ``{"data": [...], "message": "Success", "sent_at": ...}``.

    A timeline minute holds about one snapshot, so its rows form one document.
    """
    item = F.struct("b_id", iso_text(F.col("created_at")).alias("created_at"), "lon", "lat")
    data = rows.agg(F.collect_list(item).alias("data"))
    doc = F.struct(F.coalesce(F.col("data"), F.array()).alias("data"), F.lit("Success").alias("message"),
                   F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("sent_at"))
    return data.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def timeline_json_envelope(spark: SparkSession, data_dir: str, minute: int = 1439,
                           as_of: str = "2024-04-30") -> DataFrame:
    """The timeline endpoint's JSON document for one minute."""
    rows = S.timeline_slice(observations(spark, data_dir), minute, as_of).select(
        F.col("batch_id").alias("b_id"), "created_at", "lon", "lat")
    return timeline_envelope(rows)


def snapshot_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local display labels of every snapshot."""
    return S.snapshot_time_labels(observation_rows(spark, data_dir))


def minute_buckets(spark: SparkSession, data_dir: str, day: str = "2024-04-30") -> DataFrame:
    """Every playback frame of one local day, grouped by local ``HHmm``."""
    return S.minute_buckets(observations(spark, data_dir), day)


def snapshot_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot as a GeoJSON ``FeatureCollection`` of its located points.

    Features are ordered by longitude then latitude, so the same snapshot
    always gives the same text. A snapshot is one poll, so its points form
    one document.
    """
    o = observations(spark, data_dir)
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    positions = F.sort_array(F.collect_list(F.when(located, F.struct("lon", "lat"))))
    feature = F.transform("positions", lambda p: F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(p["lon"], p["lat"]).alias("coordinates")).alias("geometry"),
        F.create_map().cast("map<string,string>").alias("properties")))
    return (o.groupBy("batch_id", "created_at").agg(positions.alias("positions"))
            .select("batch_id", "created_at", F.to_json(F.struct(
                F.lit("FeatureCollection").alias("type"), feature.alias("features"))).alias("geojson")))


def snapshot_calendar_refresh(spark: SparkSession, data_dir: str, calendar_table: str | None = None) -> DataFrame:
    """Append calendar rows (local weekday, ``HHmm``) for snapshots not yet in the calendar table.

    Returns the rows appended by this run; a second run appends nothing.
    """
    table = calendar_table or work_folder(spark, "snapshot_calendar")
    existing = read_or_empty(spark, table, CALENDAR_SCHEMA)
    fresh = S.snapshot_calendar(observation_rows(spark, data_dir)).join(
        existing.select("batch_id", "created_at"), ["batch_id", "created_at"], "left_anti")
    run = work_folder(spark, "snapshot_calendar_run")
    fresh.write.parquet(run)
    appended = spark.read.parquet(run)
    append_table(appended, table)
    return appended


# --- Spatial joins and district counts ----------------------------------------

def join_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name`` for every observation strictly inside a district."""
    return assign_districts(observations(spark, data_dir).select("id", "lon", "lat"),
                            district_index(spark, data_dir), CONTAINS).select("id", "name")


def join_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name`` for every observation inside or on the boundary of a district."""
    return assign_districts(observations(spark, data_dir).select("id", "lon", "lat"),
                            district_index(spark, data_dir), COVERS).select("id", "name")


def unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located observations that no district covers, boundaries included."""
    flagged = flag_covered(observations(spark, data_dir).select("id", "batch_id", "lon", "lat"),
                           district_index(spark, data_dir), COVERS)
    return flagged.where(F.col("in_district") == F.lit(False)).select("id", "batch_id", "lon", "lat")


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, located rows and located rows in no district for each snapshot."""
    flagged = flag_covered(observations(spark, data_dir).select("batch_id", "created_at", "lon", "lat"),
                           district_index(spark, data_dir), COVERS)
    return flagged.groupBy("batch_id", "created_at").agg(
        F.count(F.lit(1)).alias("points"),
        F.count("in_district").alias("located"),
        F.count(F.when(~F.col("in_district"), 1)).alias("outside"))


def snapshot_district_counts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Points of every snapshot id per district, written as the snapshot count table."""
    counts = D.snapshot_district_counts(observations(spark, data_dir).select("batch_id", "lon", "lat"),
                                        district_index(spark, data_dir))
    out = table or work_folder(spark, "snapshot_district_counts")
    counts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def snapshot_time_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every poll (batch id and time) per district, strict containment."""
    return D.snapshot_time_district_counts(
        observations(spark, data_dir).select("batch_id", "created_at", "lon", "lat"), district_index(spark, data_dir))


def windowed_district_counts(spark: SparkSession, data_dir: str, window: str = "15 seconds") -> DataFrame:
    """Points per district in every 15-second event-time window of the whole history."""
    return D.windowed_district_counts(observations(spark, data_dir).select("created_at", "lon", "lat"),
                                      district_index(spark, data_dir), window)


def district_counts_at_minute(spark: SparkSession, data_dir: str, minute: int = 1439,
                              as_of: str = "2024-04-30") -> DataFrame:
    """Taxis per district during one timeline minute."""
    return D.district_counts_at_minute(observations(spark, data_dir).select("created_at", "lon", "lat"),
                                       district_index(spark, data_dir), minute, as_of)


def district_counts_refresh(spark: SparkSession, data_dir: str, publish_to: str | None = None,
                            time_of: str = "snapshot") -> DataFrame:
    """Newest snapshot per district with boundary points, plus weekday and ``HH:mm:ss``.

    The result replaces the published version at ``publish_to`` (a new
    folder per run next to it); :func:`fleetlens.streaming.jobs.schedule_refresh`
    reruns it once a minute.
    """
    result = D.district_counts_with_calendar(points(S.newest_snapshot_rows(observation_rows(spark, data_dir))),
                                             district_index(spark, data_dir),
                                             read_table(spark, data_dir, DISTRICTS), time_of)
    out = publish_to or work_folder(spark, "district_counts_refresh")
    result.write.mode("overwrite").parquet(out)
    return D.rank_districts(spark.read.parquet(out))


def district_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxis per snapshot for each district, local weekday and hour."""
    return D.district_hourly_profile(observations(spark, data_dir).select("batch_id", "created_at", "lon", "lat"),
                                     district_index(spark, data_dir))


# --- Districts ------------------------------------------------------------------

def district_wkt_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """District WKT as nested coordinate arrays, with ring count and vertex bounds."""
    shapes = district_shapes(spark, data_dir)
    b = bounds(F.col("geometry"))
    return shapes.select("name", "geometry", ring_count(F.col("geometry")).cast("int").alias("rings"),
                         b["min_lon"].alias("min_lon"), b["min_lat"].alias("min_lat"),
                         b["max_lon"].alias("max_lon"), b["max_lat"].alias("max_lat"))


def map_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON feature per district and its bounding-box midpoint."""
    return D.map_districts(district_shapes(spark, data_dir))


def district_centers_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label point (bounding-box midpoint) and outline of each district as one GeoJSON document."""
    return D.district_centers_geojson(district_shapes(spark, data_dir))


def district_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed districts of every landed district-feed answer."""
    return F_.district_feed_scan(read_table(spark, data_dir, DISTRICT_RESPONSES))


def district_geojson_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed entries with their GeoJSON outline parsed (null when malformed)."""
    return F_.district_geojson_parse(read_table(spark, data_dir, DISTRICT_RESPONSES))


def district_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the district table from the landed feed answers and write it as a new version."""
    current = district_shapes(spark, data_dir)
    updates = F_.district_geojson_parse(read_table(spark, data_dir, DISTRICT_RESPONSES))
    out = target or work_folder(spark, "districts")
    D.refresh_districts(current, updates).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def boundary_change_recount(spark: SparkSession, data_dir: str, counts: str | None = None,
                            corrected: str | None = None) -> DataFrame:
    """Correct the snapshot count table after district outlines changed, and report what changed.

    Only districts whose outline differs after the refresh are counted again, over the whole
    history. ``counts`` is the count table (made from the stored outlines when not given); its
    new version goes to ``corrected``. A run on a corrected table reports and changes nothing.
    """
    held = spark.read.parquet(counts) if counts else snapshot_district_counts(spark, data_dir)
    current = materialize(district_shapes(spark, data_dir), "current-outlines")
    # Written once, so that each outline is parsed once and not again for every comparison.
    updates = materialize(F_.district_geojson_parse(read_table(spark, data_dir, DISTRICT_RESPONSES)), "feed-outlines")
    refreshed = materialize(D.refresh_districts(current, updates), "refreshed-outlines")
    moved = materialize(D.changed_outlines(current, refreshed), "changed-outlines")
    recounted = D.snapshot_district_counts(observations(spark, data_dir).select("batch_id", "lon", "lat"),
                                           build_district_index(moved))
    changes = materialize(D.count_changes(held.join(moved.select("name"), "name", "left_semi"), recounted), "count-changes")
    D.apply_count_changes(held, changes).write.parquet(corrected or work_folder(spark, "corrected_district_counts"))
    return changes


# --- Forecast ---------------------------------------------------------------------

def district_availability_forecast(spark: SparkSession, data_dir: str, model: str | None = None,
                                   test_days: int = 7) -> DataFrame:
    """Forecast taxis per district from local weekday and hour, next to the actual counts.

    The model learns from all polls but those of the last ``test_days`` days, is saved to
    ``model`` for later forecasts, and is tried on the polls held back.
    """
    polls = materialize(S.distinct_snapshots(observation_rows(spark, data_dir)), "polls")
    counts = materialize(snapshot_time_district_counts(spark, data_dir), "poll-counts")
    newest = polls.agg(F.unix_micros(F.max("created_at"))).first()[0] or 0
    held_back = F.col("created_at") > F.timestamp_micros(F.lit(newest - test_days * 86_400_000_000))
    out = model or work_folder(spark, "availability_model")
    D.fit_availability(read_table(spark, data_dir, DISTRICTS).select("name"), polls.where(~held_back),
                       counts.where(~held_back)).write.parquet(out)
    forecast = D.forecast_availability(polls.where(held_back), spark.read.parquet(out))
    return (forecast.join(counts.where(held_back), ["batch_id", "created_at", "name"], "left")
            .select("batch_id", "created_at", "name", F.coalesce("count", F.lit(0)).alias("actual"), "predicted"))


# --- Position feed ----------------------------------------------------------------

def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed poll assembled from its pages, with truncation flagged."""
    return F_.paged_feed_scan(read_table(spark, data_dir, FEED_PAGES))


def points_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point text of every landed feed item (null when a coordinate is missing)."""
    items = F_.feed_item_positions(read_table(spark, data_dir, FEED_PAGES))
    return items.select("poll_id", "page_skip", "position",
                        point_to_wkt(F.col("lon"), F.col("lat")).alias("location"))


# --- Hotspots -----------------------------------------------------------------------

def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 4, rounds: int = 5) -> DataFrame:
    """k-means cluster of every located observation within its snapshot id."""
    pts = observations(spark, data_dir).select("id", "batch_id", "lon", "lat")
    return H.kmeans_assign(pts, "batch_id", k, rounds).select("id", "batch_id", "cluster")


def cluster_summary(spark: SparkSession, data_dir: str, k: int = 4, rounds: int = 5) -> DataFrame:
    """Centre and size of every non-empty k-means cluster of each snapshot id."""
    pts = observations(spark, data_dir).select("id", "batch_id", "lon", "lat")
    return H.cluster_summary(H.kmeans_assign(pts, "batch_id", k, rounds), "batch_id")


def latest_hotspots(spark: SparkSession, data_dir: str, k: int = 2, rounds: int = 5) -> DataFrame:
    """k-means clusters of the newest snapshot (the map's cluster layer)."""
    if not 2 <= k <= 50:
        raise ValueError("k must be between 2 and 50")
    pts = points(S.newest_snapshot_rows(observation_rows(spark, data_dir))).select("id", "batch_id", "lon", "lat")
    return H.cluster_summary(H.kmeans_assign(pts, "batch_id", k, rounds), "batch_id").drop("batch_id")


def kmeans_global(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """City-wide hotspots: one k-means model over all observed positions."""
    return H.kmeans_global(observations(spark, data_dir).select("lon", "lat"), k)


def density_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density grid of all observed positions on a 1/256-degree grid."""
    return H.density_heatmap(observations(spark, data_dir).select("lon", "lat"))
