"""JDBC round trip through an in-process Derby database, fan-out, union and small helpers."""

import tempfile
import uuid
from fleetlens.sources.jdbc import jdbc_append, jdbc_query_scan
from fleetlens.sources.tables import union_observations
from tests.conftest import data_dir


def test_jdbc_append_and_partitioned_query(spark):
    url = f"jdbc:derby:memory:fleetlens{uuid.uuid4().hex[:8]};create=true"
    rows = [(i, f"b{i % 3}", 103.8 + i * 1e-3) for i in range(50)]
    df = spark.createDataFrame(rows, "n int, batch_id string, lon double")
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
            "createTableColumnTypes": "batch_id VARCHAR(64)"}
    jdbc_append(df, url, "obs", opts, batch_size=7)
    whole = jdbc_query_scan(spark, url, 'SELECT * FROM obs WHERE "n" >= 10', {"driver": opts["driver"]})
    ranged = jdbc_query_scan(spark, url, 'SELECT * FROM obs WHERE "n" >= 10', {"driver": opts["driver"]},
                             partition_column='"n"', lower_bound=0, upper_bound=50, num_partitions=4)
    assert ranged.rdd.getNumPartitions() == 4
    want = sorted(r for r in rows if r[0] >= 10)
    assert sorted(tuple(r) for r in whole.collect()) == want
    assert sorted(tuple(r) for r in ranged.collect()) == want


def test_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("x", 1.0), ("x", 1.0)], "batch_id string, lon double")
    b = spark.createDataFrame([("y",)], "batch_id string")
    rows = union_observations(a, b).collect()
    assert len(rows) == 3 and rows[2].lon is None
