"""k-means per group against a plain NumPy version, and the density kernel."""

import random

import numpy as np

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from fleetlens.operators.hotspots import cluster_summary, density_heatmap, kmeans_assign, kmeans_global


def lloyd(points, ids, k, rounds):
    order = np.argsort(ids, kind="stable")
    centres = {c: points[order[c]] for c in range(min(k, len(points)))}
    def assign():
        out = []
        for p in points:
            best, dist = None, float("inf")
            for c in sorted(centres):
                d = (p[0] - centres[c][0]) ** 2 + (p[1] - centres[c][1]) ** 2
                if d < dist:
                    best, dist = c, d
            out.append(best)
        return out
    for _ in range(rounds):
        a = assign()
        centres = {c: points[[i for i, x in enumerate(a) if x == c]].mean(axis=0) for c in set(a)}
    return assign()


def test_kmeans_matches_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for g, n in (("big", 400), ("small", 3), ("one", 1)):
        for i in range(n):
            rows.append((f"{g}-{i:04d}", g, 103.6 + rnd.random() * 0.4, 1.2 + rnd.random() * 0.3))
    rows.append(("big-dup", "big", rows[0][2], rows[0][3]))  # an equal position is a separate point
    rows.append(("nopoint", "big", None, None))
    df = spark.createDataFrame(rows, "id string, batch_id string, lon double, lat double")
    got = {r.id: r.cluster for r in kmeans_assign(df, "batch_id", 4, 5).collect()}
    assert "nopoint" not in got
    for g in ("big", "small", "one"):
        grp = [r for r in rows if r[1] == g and r[2] is not None]
        pts = np.array([[r[2], r[3]] for r in grp])
        want = lloyd(pts, np.array([r[0] for r in grp]), 4, 5)
        assert [got[r[0]] for r in grp] == want
    summary = cluster_summary(kmeans_assign(df, "batch_id", 4, 5)).collect()
    assert sum(r["count"] for r in summary if r.batch_id == "big") == 401


def test_density_kernel(spark):
    df = spark.createDataFrame([(1.0 / 256 * 10 + 1e-6, 1.0 / 256 * 20 + 1e-6)] * 2 + [(None, None)],
                               "lon double, lat double")
    got = {(r.cell_x, r.cell_y): r.weight for r in density_heatmap(df).collect()}
    assert len(got) == 25 and got[(10, 20)] == 6 and got[(11, 21)] == 4 and got[(12, 18)] == 2
    assert sum(got.values()) == 2 * (3 + 8 * 2 + 16 * 1)


def test_kmeans_without_broadcast_matches(spark):
    rnd = random.Random(5)
    rows = [(f"g{g}-{i:03d}", f"g{g}", 103.6 + rnd.random() * 0.4, 1.2 + rnd.random() * 0.3)
            for g in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, batch_id string, lon double, lat double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = {r.id: r.cluster for r in kmeans_assign(df, "batch_id", 4, 5, max_broadcast_groups=0).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == {r.id: r.cluster for r in kmeans_assign(df, "batch_id", 4, 5).collect()}


def test_global_model_bounds_the_points_of_a_task(spark, monkeypatch):
    points = spark.range(0, 1000, 1, 1).selectExpr("CAST(103 + id % 10 AS double) AS lon", "1 + id / 1000 AS lat")
    read, fit = [], KMeans.fit

    def watched(self, table):
        read.extend(r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, table)

    monkeypatch.setattr(KMeans, "fit", watched)
    rows = kmeans_global(points, k=3, points_per_file=100).collect()
    assert sum(r["count"] for r in rows) == 1000
    assert max(read) <= 200
