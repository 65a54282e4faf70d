"""Plan properties the jobs rely on at scale: pruned scans, pushed filters,
broadcast joins on small sides, partial aggregation and partial group limits."""

from pyspark.sql import functions as F

from fleetlens.operators import districts as D
from fleetlens.operators import snapshots as S
from fleetlens.operators.hotspots import initial_centres
from fleetlens.plans.batch import district_index
from fleetlens.sources.tables import observation_rows, observations
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_counts_prune_columns_and_broadcast_the_index(spark):
    counts = D.snapshot_district_counts(observations(spark, SF).select("batch_id", "lon", "lat"),
                                        district_index(spark, SF))
    text = plan(counts)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<batch_id:string,location:string>" in text
    assert "partial_count" in text


def test_newest_snapshot_filter_reaches_the_reader(spark):
    text = plan(S.newest_snapshot_rows(observation_rows(spark, SF)))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id," in text


def test_timeline_bounds_reach_the_reader(spark):
    text = plan(S.timeline_slice(observation_rows(spark, SF)))
    assert "GreaterThanOrEqual(created_at," in text and "LessThan(created_at" in text


def test_kmeans_seeds_limit_each_group_before_the_shuffle(spark):
    pts = observations(spark, SF).select("id", "batch_id", "lon", "lat").where(F.col("lon").isNotNull())
    text = plan(initial_centres(pts, "batch_id", 4))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_distinct_snapshots_aggregate_before_the_shuffle(spark):
    text = plan(S.distinct_snapshots(observation_rows(spark, SF)))
    assert text.count("HashAggregate") >= 2
