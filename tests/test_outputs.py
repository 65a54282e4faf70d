"""Queries without reference SQL: invariants against other queries on the same tables."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq

from fleetlens.operators.districts import snapshot_district_counts
from fleetlens.plans import batch, outputs
from fleetlens.sinks.files import write_named_files
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def test_global_kmeans_sizes_add_up(spark):
    rows = batch.kmeans_global(spark, SF, k=6).collect()
    located = batch.point_coordinates(spark, SF).where("lon is not null").count()
    assert len(rows) == 6 and sum(r["count"] for r in rows) == located


def test_timeline_envelope_holds_the_minute(spark):
    doc = json.loads(batch.timeline_json_envelope(spark, SF).first().json)
    assert doc["message"] == "Success" and "sent_at" in doc
    rows = batch.taxi_by_time(spark, SF).collect()
    want = sorted(((r.b_id, r.lon, r.lat) for r in rows), key=repr)
    got = sorted(((d["b_id"], d["lon"], d["lat"]) for d in doc["data"]), key=repr)
    assert got == want


def test_empty_minute_gives_empty_data(spark):
    doc = json.loads(batch.timeline_json_envelope(spark, SF, minute=0, as_of="2020-01-01").first().json)
    assert doc["data"] == []


def test_feed_poll_ingest_lands_everywhere(spark):
    base = tempfile.mkdtemp(prefix="fleetlens-poll-")
    landed = outputs.feed_poll_ingest(spark, SF, base)
    n = landed.count()
    polls = batch.paged_feed_scan(spark, SF).collect()
    assert n == sum(p.points for p in polls)
    assert landed.select("id").distinct().count() == n
    assert spark.read.text(f"{base}/topic").count() == n
    assert spark.read.text(f"{base}/archive").count() == n
    truncated = {p.poll_id for p in polls if p.truncated and p.points > 0}
    assert {r.batch_id for r in spark.read.parquet(f"{base}/truncated_polls").collect()} == truncated
    message = json.loads(spark.read.text(f"{base}/topic").first().value)
    assert set(message) == {"b_id", "created_at", "lon", "lat"}


def test_lines_join_the_file_of_an_earlier_run(spark):
    base = tempfile.mkdtemp(prefix="fleetlens-named-")
    for k in (1, 2):
        write_named_files(spark.createDataFrame([("a=b%.csv", f"x{k}"), ("c.csv", f"y{k}")], "name string, line string"), base, "name")
    write_named_files(spark.createDataFrame([], "name string, line string"), base, "name")
    assert sorted(f for f in os.listdir(base) if not f.startswith(".")) == ["a=b%.csv", "c.csv"]
    with open(f"{base}/a=b%.csv", encoding="utf-8") as f:
        assert f.read() == "x1\nx2\n"


def _row_groups(path):
    meta = pq.ParquetFile(path).metadata
    return [meta.row_group(k) for k in range(meta.num_row_groups)]
