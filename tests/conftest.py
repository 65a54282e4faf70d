import datetime as dt
import math
import os

import pytest

from fleetlens.session import build_session

TABLES = ["taxi_points", "districts", "feed_messages", "topic_history", "feed_pages", "archive_lines", "district_responses"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("fleetlens-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def _coarse(value):
    if isinstance(value, float):
        return round(value, 5)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    """Equal multisets of rows, doubles equal up to the last bits of rounding."""
    g = sorted((tuple(normalise(v) for v in r) for r in got), key=lambda t: repr(_coarse(t)))
    w = sorted((tuple(normalise(v) for v in r) for r in want), key=lambda t: repr(_coarse(t)))
    assert len(g) == len(w)
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    assert not bad, bad[:3]


def duckdb_rows(sql: str, folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
