"""Each query with reference SQL gives the same multiset of rows as DuckDB on the same tables."""

import pytest

from fleetlens.plans import batch, outputs
from fleetlens.plans.reference_sql import BY_QUERY
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

QUERIES = {
    "newest_snapshot_id": batch.newest_snapshot_id,
    "latest_snapshot": batch.latest_snapshot,
    "distinct_snapshots": batch.distinct_snapshots,
    "point_coordinates": batch.point_coordinates,
    "bbox_filter": batch.bbox_filter,
    "taxi_by_time": batch.taxi_by_time,
    "snapshot_calendar_refresh": batch.snapshot_calendar_refresh,
    "snapshot_time_labels": batch.snapshot_time_labels,
    "density_heatmap": batch.density_heatmap,
    "join_contains": batch.join_contains,
    "join_covers": batch.join_covers,
    "unmatched_points": batch.unmatched_points,
    "district_taxi_availability": batch.district_taxi_availability,
    "district_counts_refresh": batch.district_counts_refresh,
    "snapshot_district_counts": batch.snapshot_district_counts,
    "windowed_district_counts": batch.windowed_district_counts,
    "district_counts_at_minute": batch.district_counts_at_minute,
    "snapshot_sizes": batch.snapshot_sizes,
    "district_hourly_profile": batch.district_hourly_profile,
    "paged_feed_scan": batch.paged_feed_scan,
    "district_feed_scan": batch.district_feed_scan,
    "district_wkt_parse": batch.district_wkt_parse,
    "observation_table_build": outputs.observation_table_build,
    "points_to_wkt": batch.points_to_wkt,
    "daily_csv_archive": outputs.daily_csv_archive,
    "minute_buckets": batch.minute_buckets,
    "kmeans_assign": batch.kmeans_assign,
    "cluster_summary": batch.cluster_summary,
    "latest_hotspots": batch.latest_hotspots,
    "district_geojson_parse": batch.district_geojson_parse,
    "map_districts": batch.map_districts,
    "observation_publish": outputs.observation_publish,
    "district_refresh": batch.district_refresh,
    "boundary_change_recount": batch.boundary_change_recount,
    "topic_table_reconcile": batch.topic_table_reconcile,
    "district_centers_geojson": batch.district_centers_geojson,
    "snapshot_geojson": batch.snapshot_geojson,
    "poll_gaps": batch.poll_gaps,
    "snapshot_time_district_counts": batch.snapshot_time_district_counts,
}

ORDERED = {"district_taxi_availability", "district_counts_refresh"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = QUERIES[name](spark, folder).collect()
    want = duckdb_rows(BY_QUERY[name], folder)
    assert_same_rows(got, want)
    if name in ORDERED:
        assert [tuple(r)[:2] for r in got] == [tuple(r)[:2] for r in want]
