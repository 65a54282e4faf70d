"""Jobs that keep derived tables current: whole results against SQL, and what a second run does."""

import datetime as dt
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import outlines as O
from fleetlens.operators import pyramid as P
from fleetlens.plans import batch, upkeep
from fleetlens.plans.upkeep_sql import BY_QUERY
from fleetlens.sources.tables import district_shapes, observation_rows, read_table
from tests.conftest import as_bag, assert_same_rows, data_dir, duckdb_rows

SF = data_dir("sf0.01")
QUERIES = {
    "snapshot_counts_increment": upkeep.snapshot_counts_increment,
    "district_outline_history": upkeep.district_outline_history,
    "stream_refreshed_districts": upkeep.stream_refreshed_districts,
    "heatmap_levels": upkeep.heatmap_levels,
    "hotspot_regions": upkeep.hotspot_regions,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    assert_same_rows(QUERIES[name](spark, data_dir(scale)).collect(), duckdb_rows(BY_QUERY[name], data_dir(scale)))


def test_counts_extended_in_steps_equal_one_recount(spark):
    rows, index, table = observation_rows(spark, SF), batch.district_index(spark, SF), tempfile.mkdtemp(prefix="fleetlens-counts-") + "/t"
    for until in (dt.datetime(2024, 3, 20), dt.datetime(2024, 4, 2, 3, 4, 5), None):
        upkeep.extend_snapshot_counts(rows, index, table, until).count()
    assert upkeep.extend_snapshot_counts(rows, index, table).count() == 0
    want = batch.snapshot_district_counts(spark, SF).select("batch_id", "name", "count")
    assert as_bag(upkeep.read_snapshot_counts(spark, table).select("batch_id", "name", "count").collect()) == as_bag(want.collect())
    newer = rows.where("created_at >= '2024-04-02 03:04:05'")
    assert as_bag(upkeep.extend_snapshot_counts(newer, index, table, dt.datetime(2030, 1, 1)).collect()) == []


def test_applying_the_same_answers_again_adds_no_version(spark):
    responses = read_table(spark, SF, "district_responses")
    history = O.history_of(district_shapes(spark, SF), responses)
    again = O.outline_history(history, O.fetched_outlines(responses))
    assert as_bag(again.collect()) == as_bag(history.select(*again.columns).collect())
    assert history.where("version > 1").count() > 0


def test_views_read_their_own_level_and_area(spark):
    folder = tempfile.mkdtemp(prefix="fleetlens-levels-") + "/t"
    P.write_levels(upkeep.heatmap_levels(spark, SF), folder)
    view = P.read_view(spark.read.parquet(folder), 9, 103.8, 1.3, 103.82, 1.32)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in plan and "GreaterThanOrEqual(cell_x" in plan
    assert view.count() == 11 * 11


def test_curve_key_interleaves_bits(spark):
    cells = spark.createDataFrame([(x, y) for x in (-3, 0, 5, 26600) for y in (-1, 2, 343)], "x long, y long")
    def plain(x, y):
        x, y = x + P.CELL_ORIGIN, y + P.CELL_ORIGIN
        return sum((x >> k & 1) << 2 * k | (y >> k & 1) << 2 * k + 1 for k in range(31))
    assert all(r.k == plain(r.x, r.y) for r in cells.select("x", "y", P.curve_key(F.col("x"), F.col("y")).alias("k")).collect())


def test_hilbert_key_moves_to_a_neighbour_at_every_step(spark):
    cells = spark.range(256).selectExpr("id % 16 AS x", "id div 16 AS y")
    path = cells.withColumn("key", P.hilbert_key(F.col("x"), F.col("y"), 4)).orderBy("key").collect()
    assert [r.key for r in path] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(path, path[1:]))
    odd = spark.createDataFrame([(None, 3), (-9, 2 ** 62), (-2 ** 63, None)], "x long, y long")
    assert all(0 <= r.key < 256 for r in odd.select(P.hilbert_key(F.col("x"), F.col("y"), 4).alias("key")).collect())
