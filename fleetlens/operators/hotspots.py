"""Where taxis concentrate: k-means clusters per snapshot and a smoothed density grid.

k-means runs as Lloyd rounds of DataFrame operations. Each round joins the
points to their group's current centres (one row per group holding at most
``k`` centres), picks the nearest centre with an array fold, and averages per
(group, cluster) with a partial aggregation. No group is ever collected into
one task: a snapshot holding a large share of the points is split by adaptive
skew handling in the join and reduced map-side in the aggregation. Centres are
written to the shared work folder after every round, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize, setting

# Largest number of groups whose centres are broadcast to the points.
MAX_BROADCAST_GROUPS = 500_000
# Tasks that fit the city-wide model read about two such files each.
POINTS_PER_FILE = 500_000
FIT_READ_BYTES = 8 << 20



def _nearest(centres: Column, k: int) -> Column:
    """Number of the nearest of at most ``k`` centres by Euclidean distance;
    ties go to the lowest number.

    ``k`` is known when the plan is built, so the comparison is unrolled into
    plain expressions that whole-stage code generation compiles (an array
    fold would be interpreted row by row). Centres are sorted by number, so
    the first position holding the minimum distance is the lowest number.
    """
    def dist(i):
        c = centres[i]
        return F.when(F.size(centres) > i, (F.col("lon") - c["lon"]) * (F.col("lon") - c["lon"])
                      + (F.col("lat") - c["lat"]) * (F.col("lat") - c["lat"]))

    ds = [dist(i) for i in range(k)]
    best = F.least(*ds) if k > 1 else ds[0]
    pick = F.when(ds[0] == best, centres[0]["cluster"])
    for i in range(1, k):
        pick = pick.when(ds[i] == best, centres[i]["cluster"])
    return pick


def _as_centre_lists(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("cluster", "lon", "lat"))).alias("centres")))


def _assign(pts: DataFrame, centres: DataFrame, key: str, small: bool, k: int) -> DataFrame:
    c = F.broadcast(centres) if small else centres
    return pts.join(c, key).withColumn("cluster", _nearest(F.col("centres"), k)).drop("centres")


def initial_centres(pts: DataFrame, key: str, k: int) -> DataFrame:
    """The points of the ``k`` rows with the smallest id per group, numbered 0..k-1 in id order.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each
    task before the shuffle (a partial group limit).
    """
    w = Window.partitionBy(key).orderBy("id")
    seeds = (pts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
             .select(key, (F.col("_rn") - 1).cast("int").alias("cluster"), "lon", "lat"))
    return _as_centre_lists(seeds, key)


def kmeans_assign(pts: DataFrame, key: str = "batch_id", k: int = 4, rounds: int = 5,
                  max_broadcast_groups: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Cluster the located points of each group; returns the input rows plus ``cluster``.

    ``pts`` needs ``id``, ``key``, ``lon`` and ``lat``; rows without a point are
    left out. A centre that loses all its points is dropped for good.
    """
    # The narrow located rows are written once; every round reads them back
    # instead of re-scanning and re-parsing the source.
    located = materialize(pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "kmeans_points")
    centres = materialize(initial_centres(located, key, k), "kmeans_centres")
    # One row per group; later rounds never add groups, so one size check holds for all rounds.
    small = centres.limit(max_broadcast_groups + 1).count() <= max_broadcast_groups
    for _ in range(rounds):
        assigned = _assign(located, centres, key, small, k)
        means = assigned.groupBy(key, "cluster").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
        centres = materialize(_as_centre_lists(means, key), "kmeans_centres")
    return _assign(located, centres, key, small, k)


def cluster_summary(assigned: DataFrame, key: str = "batch_id") -> DataFrame:
    """Centre (mean position) and size of every non-empty cluster."""
    return (assigned.groupBy(key, "cluster")
            .agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"), F.count(F.lit(1)).alias("count")))


def kmeans_global(pts: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 20, points_per_file: int = POINTS_PER_FILE) -> DataFrame:
    """One k-means model over all located points (Spark ML, k-means|| initialisation):
    ``cluster, lon, lat, count`` per centre.

    The positions are written once, in files of ``points_per_file``. Spark ML keeps each task's points
    in memory, several times their stored size, so a task takes few files however many points there are."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = pts.sparkSession
    located = materialize(pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("lon", "lat"), "kmeans_points", points_per_file)
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(located)
    with setting(spark, "spark.sql.files.maxPartitionBytes", FIT_READ_BYTES):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "cluster int, lon double, lat double")
    sizes = model.transform(vec).groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))
    return centre_df.join(sizes, "cluster", "left").select(
        "cluster", "lon", "lat", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def kernel_offsets(radius: int = 2) -> Column:
    """Integer pyramid kernel: weight ``radius + 1 - max(|dx|, |dy|)`` for offsets within ``radius``."""
    offs = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                     F.lit(radius + 1 - max(abs(dx), abs(dy))).cast("long").alias("w"))
            for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)]
    return F.array(*offs)


def density_heatmap(pts: DataFrame, cells_per_degree: int = 256, radius: int = 2) -> DataFrame:
    """Smoothed density: each located point adds the kernel weights around its cell.

    Points are first counted per cell (partial aggregation), so the kernel is
    spread once per occupied cell rather than once per point.
    """
    r = float(cells_per_degree)
    per_cell = (pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                .groupBy(F.floor(F.col("lon") * r).alias("cx"), F.floor(F.col("lat") * r).alias("cy"))
                .agg(F.count(F.lit(1)).alias("n")))
    spread = per_cell.select("cx", "cy", "n", F.explode(kernel_offsets(radius)).alias("o"))
    return (spread.groupBy((F.col("cx") + F.col("o.dx")).alias("cell_x"),
                           (F.col("cy") + F.col("o.dy")).alias("cell_y"))
            .agg(F.sum(F.col("n") * F.col("o.w")).alias("weight"))
            .where(F.col("weight") > 0))
