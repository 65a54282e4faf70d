"""Column functions: point and polygon text, GeoJSON, times, message decoding."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.geometry import (bounds, multipolygon_from_geojson, multipolygon_from_wkt,
                                          point_from_wkt, point_to_wkt, ring_count)
from fleetlens.functions.timefmt import iso_text, local_dow, local_hhmm, parse_iso_utc


def test_point_parsing(spark):
    df = spark.createDataFrame([("POINT(103.804931640625 1.30298)",), ("POINT(None None)",), (None,),
                                ("POINT(1 2 3)",), ("oops",)], "loc string")
    got = [tuple(r.p) for r in df.select(point_from_wkt("loc").alias("p")).collect()]
    assert got == [(103.804931640625, 1.30298), (None, None), (None, None), (None, None), (None, None)]


def test_point_text_round_trip(spark):
    df = spark.createDataFrame([(103.8, 1.30298), (103.804931640625, 1.2), (None, 1.0)], "lon double, lat double")
    got = [r.t for r in df.select(point_to_wkt(F.col("lon"), F.col("lat")).alias("t")).collect()]
    assert got == ["POINT(103.8 1.30298)", "POINT(103.804931640625 1.2)", None]


def test_polygon_text_and_bounds(spark):
    wkt = "MULTIPOLYGON(((0 0,4 0,4 4,0 4,0 0),(1 1,1 2,2 2,1 1)),((10 10,11 10,11 11,10 10)))"
    df = spark.createDataFrame([(wkt,), (None,), ("MULTIPOLYGON(((0 0,1",)], "w string")
    rows = df.select(multipolygon_from_wkt("w").alias("g")).select(
        "g", ring_count(F.col("g")).alias("n"), bounds(F.col("g")).alias("b")).collect()
    assert rows[0].g[1][0][2] == [11.0, 11.0] and rows[0].n == 3
    assert tuple(rows[0].b) == (0.0, 0.0, 11.0, 11.0)
    assert rows[1].g is None and rows[1].n == 0
    assert rows[2].g is None


def test_geojson_polygon_wrapped_and_malformed_null(spark):
    df = spark.createDataFrame([('{"type":"Polygon","coordinates":[[[1,2],[3,4],[5,6],[1,2]]]}',),
                                ('{"type":"MultiPolygon","coordinates":[[[[1,2],[3,4',),
                                ('{"type":"Point","coordinates":[1,2]}',),
                                ('{"type":"MultiPolygon","coordinates":[[1,2]]}',)], "g string")
    got = [r.m for r in df.select(multipolygon_from_geojson("g").alias("m")).collect()]
    assert got[0] == [[[[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [1.0, 2.0]]]]
    assert got[1:] == [None, None, None]


def test_local_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 27, 15, 59, 59),), (dt.datetime(2024, 4, 27, 16, 5),)],
                               "t timestamp")
    got = [(r.d, r.h) for r in df.select(local_dow("t").alias("d"), local_hhmm("t").alias("h")).collect()]
    assert got == [(7, 2359), (1, 5)]


def test_iso_text_and_parse(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 24, 12, 57, 55, 876444),),
                                (dt.datetime(2024, 4, 24, 12, 57, 55),)], "t timestamp")
    got = [r.s for r in df.select(iso_text("t").alias("s")).collect()]
    assert got == ["2024-04-24T12:57:55.876444", "2024-04-24T12:57:55"]
    back = spark.createDataFrame([(s,) for s in got + ["2024-03-0", "None"]], "s string") \
        .select(parse_iso_utc("s").alias("t")).collect()
    assert [r.t for r in back] == [dt.datetime(2024, 4, 24, 12, 57, 55, 876444),
                                   dt.datetime(2024, 4, 24, 12, 57, 55), None, None]


def test_jobs_pin_the_session_clock_to_utc(spark):
    from fleetlens.plans import batch
    from tests.conftest import data_dir
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = batch.snapshot_calendar_refresh(spark, data_dir("sf0.01"), tempfile_folder()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = min(rows, key=lambda r: r.created_at)
    assert first.created_at == dt.datetime(2024, 3, 1, 16, 44, 31, 322032)
    assert (first.dow, first.time) == (7, 44)


def tempfile_folder() -> str:
    import tempfile
    return tempfile.mkdtemp(prefix="fleetlens-utc-") + "/calendar"


def test_poll_gaps_across_midnight(spark):
    from fleetlens.operators.snapshots import poll_gaps
    times = [dt.datetime(2024, 4, 1, 23, 58, 0), dt.datetime(2024, 4, 1, 23, 59, 30),
             dt.datetime(2024, 4, 2, 0, 1, 0), dt.datetime(2024, 4, 2, 0, 2, 31), dt.datetime(2024, 4, 2, 0, 2, 31),
             dt.datetime(2024, 4, 4, 0, 0, 0)]
    df = spark.createDataFrame([(f"b{i}", t) for i, t in enumerate(times)], "batch_id string, created_at timestamp")
    got = sorted((r.previous_at, r.created_at, r.gap_seconds) for r in poll_gaps(df).collect())
    assert got == [(dt.datetime(2024, 4, 2, 0, 1, 0), dt.datetime(2024, 4, 2, 0, 2, 31), 91.0),
                   (dt.datetime(2024, 4, 2, 0, 2, 31), dt.datetime(2024, 4, 4, 0, 0, 0), 172649.0)]


def test_refresh_counts_with_district_insert_time(spark):
    from fleetlens.plans import batch
    from tests.conftest import data_dir
    folder = data_dir("sf0.01")
    snap = {r.district: r for r in batch.district_counts_refresh(spark, folder).collect()}
    own = {r.district: r for r in batch.district_counts_refresh(spark, folder, time_of="district").collect()}
    inserted = {r.name: r.created_at for r in spark.read.parquet(f"{folder}/districts.parquet").collect()}
    assert set(own) == set(snap)
    assert all(own[d].taxi_count == snap[d].taxi_count and own[d].created_at == inserted[d] for d in own)
