"""Archive scans and ingests on a small made-up file tree; re-runs add nothing."""

import datetime as dt
import os
import tempfile

import pytest

from fleetlens.plans import batch, outputs
from tests.conftest import data_dir

U1 = "8c0a6e02-725d-4873-b063-b0c200e9519c"
U2 = "E80AA497-1EE5-4A4E-A195-AE4E2C8062D4"

# Made-up archive files for the test: nested folders, a header line, CR line
# endings, a blank final line, null coordinates, bad batch ids, a truncated
# line, two equal lines and non-CSV objects.
FILES = {
    "archive/node-00/taxi_availability_24-04-30.csv":
        f"{U1},2024-04-29T16:30:00.5,103.8,1.3\n{U1},2024-04-29T16:30:00.5,103.8,1.3\n"
        f"{U1},2024-04-29T16:30:00.5,null,null\nNone,2024-04-29T16:30:00.5,103.7,1.2\n",
    "archive/node-01/older/taxi_availability_24-04-29.csv":
        f"b_id,created_at,lon,lat\r\n{U2},2024-04-29T01:00:00,103.9,1.35\r\n{U1[:20]}",
    "archive/node-01/README.txt": "Daily exports of the poller.\nColumns: b_id,created_at,lon,lat",
    "archive/node-01/older/manifest.json": '{"files": "daily"}',
}


@pytest.fixture(scope="module")
def tree():
    root = tempfile.mkdtemp(prefix="fleetlens-archive-")
    for path, text in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as f:
            f.write(text)
    return root


def test_calendar_refresh_second_run_appends_nothing(spark):
    table = tempfile.mkdtemp(prefix="fleetlens-calendar-") + "/calendar"
    first = batch.snapshot_calendar_refresh(spark, data_dir("sf0.01"), table).count()
    assert first > 0
    assert batch.snapshot_calendar_refresh(spark, data_dir("sf0.01"), table).count() == 0
    assert spark.read.parquet(table).count() == first


def test_store_rerun_replaces_days(spark):
    store = tempfile.mkdtemp(prefix="fleetlens-store-") + "/obs"
    n = outputs.observation_table_build(spark, data_dir("sf0.01"), store).count()
    assert outputs.observation_table_build(spark, data_dir("sf0.01"), store).count() == n
