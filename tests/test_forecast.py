"""The recount after boundary changes and the availability forecast."""

from fleetlens.plans import batch
from fleetlens.plans.reference_sql import SNAPSHOT_TIME_DISTRICT_COUNTS
from fleetlens.session import work_folder
from tests.conftest import data_dir, duckdb_rows

# Summed error of predicting each district's mean at the same local hour, learned before the last seven days.
HOURLY_MEAN_ERROR = f"""
WITH counts AS ({SNAPSHOT_TIME_DISTRICT_COUNTS}),
polls AS (SELECT DISTINCT batch_id, timezone('UTC', created_at) AS created_at FROM taxi_points),
grid AS (SELECT p.*, d.name, coalesce(c.count, 0) AS n, hour(p.created_at + INTERVAL 8 HOUR) AS h,
                p.created_at > (SELECT max(created_at) FROM polls) - INTERVAL 7 DAY AS test
         FROM polls p CROSS JOIN districts d LEFT JOIN counts c
           ON c.batch_id = p.batch_id AND c.created_at = p.created_at AND c.name = d.name),
hourly AS (SELECT name, h, avg(n) AS m FROM grid WHERE NOT test GROUP BY ALL),
overall AS (SELECT name, avg(n) AS m FROM grid WHERE NOT test GROUP BY ALL)
SELECT count(*), sum(n), sum(abs(n - coalesce(hourly.m, overall.m, 0)))
FROM grid LEFT JOIN hourly USING (name, h) LEFT JOIN overall USING (name) WHERE test
"""


def test_forecast_is_close_to_the_hourly_mean_or_better(spark):
    for scale in ("sf0.01", "odd"):
        rows = batch.district_availability_forecast(spark, data_dir(scale)).collect()
        n, taxis, error = duckdb_rows(HOURLY_MEAN_ERROR, data_dir(scale))[0]
        assert (len(rows), sum(r.actual for r in rows)) == (n, taxis)
        assert all(0 <= r.predicted < float("inf") for r in rows)
        found = sum(abs(r.actual - r.predicted) for r in rows)
        print(scale, n, taxis, error, found)
        assert found <= 1.1 * float(error)


def test_recount_of_a_corrected_table_changes_nothing(spark):
    folder, corrected = data_dir("sf0.01"), work_folder(spark, "corrected")
    assert batch.boundary_change_recount(spark, folder, corrected=corrected).count() > 0
    assert spark.read.parquet(corrected).where("count <= 0").count() == 0
    assert batch.boundary_change_recount(spark, folder, counts=corrected).count() == 0
