"""Point-in-district joins on hand-built shapes, checked against a brute-force ray cast."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geometry import multipolygon_from_wkt
from fleetlens.operators.spatial import CONTAINS, COVERS, assign_districts, build_district_index, flag_covered

S = 1 / 512  # grid step of the test shapes: exact binary fractions


def square_with_hole(ox, oy):
    """Shell (0,0)-(48,0)-(48,16)-(24,40)-(0,40) with hole (8..16, 8..16) and island (40..46, 32..38)."""
    def p(u, v):
        return f"{(53056 + ox + u) * S} {(576 + oy + v) * S}"
    shell = ",".join(p(u, v) for u, v in [(0, 0), (48, 0), (48, 16), (24, 40), (0, 40), (0, 0)])
    hole = ",".join(p(u, v) for u, v in [(8, 8), (8, 16), (16, 16), (16, 8), (8, 8)])
    island = ",".join(p(u, v) for u, v in [(40, 32), (46, 32), (46, 38), (40, 38), (40, 32)])
    return f"MULTIPOLYGON((({shell}),({hole})),(({island})))"


def local_point(ox, oy, u, v):
    return ((53056 + ox + u) * S, (576 + oy + v) * S)


@pytest.fixture(scope="module")
def index(spark):
    shapes = spark.createDataFrame(
        [("A", square_with_hole(0, 0)), ("B", square_with_hole(48, 0)), ("NULL", None)],
        "name string, location string").select("name", multipolygon_from_wkt(F.col("location")).alias("geometry"))
    return build_district_index(shapes)


def _pairs(spark, index, pts, mode):
    df = spark.createDataFrame(pts, "id string, lon double, lat double")
    return {(r.id, r.name) for r in assign_districts(df, index, mode).collect()}


CASES = [
    # id, local (u, v) in A, contains, covers
    ("inside", (4, 4), {"A"}, {"A"}),
    ("island", (43, 35), {"A"}, {"A"}),
    ("hole", (12, 12), set(), set()),
    ("box_not_shape", (38, 30), set(), set()),
    ("hole_edge", (8, 12), set(), {"A"}),
    ("slant", (36, 28), set(), {"A"}),
    ("vertex", (48, 16), set(), {"A", "B"}),
    ("ray_through_vertex", (4, 16), {"A"}, {"A"}),
    ("shared_border", (48, 8), set(), {"A", "B"}),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, index, case):
    name, (u, v), want_contains, want_covers = case
    lon, lat = local_point(0, 0, u, v)
    pts = [(name, lon, lat)]
    assert {n for _, n in _pairs(spark, index, pts, CONTAINS)} == want_contains
    assert {n for _, n in _pairs(spark, index, pts, COVERS)} == want_covers


def test_null_point_matches_nothing(spark, index):
    assert _pairs(spark, index, [("n", None, None)], COVERS) == set()
    df = spark.createDataFrame([("n", None, None)], "id string, lon double, lat double")
    assert flag_covered(df, index).collect()[0].in_district is None


def _brute(x, y, rings):
    n, on = 0, False
    for ring in rings:
        for (a, b), (c, d) in zip(ring, ring[1:]):
            cross = (c - a) * (y - b) - (x - a) * (d - b)
            if cross == 0 and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d):
                on = True
            if (b > y) != (d > y) and ((cross > 0) == (d > b)):
                n += 1
    return (not on and n % 2 == 1), (on or n % 2 == 1)


def test_grid_join_equals_brute_force(spark, index):
    rows = spark.createDataFrame([("A", square_with_hole(0, 0)), ("B", square_with_hole(48, 0))],
                                 "name string, location string").collect()
    shapes = {}
    for r in rows:
        import re
        shapes[r.name] = [[tuple(map(float, p.split())) for p in ring.split(",")]
                          for ring in re.findall(r"\(([^()]+)\)", r.location)]
    rnd = random.Random(7)
    pts = []
    for i in range(3000):
        u, v = rnd.randint(-4, 100), rnd.randint(-4, 44)
        if i % 3 == 0:  # off the grid too
            u, v = u + rnd.random(), v + rnd.random()
        lon, lat = local_point(0, 0, u, v)
        pts.append((f"p{i}", lon, lat))
    for mode, k in ((CONTAINS, 0), (COVERS, 1)):
        want = {(pid, name) for pid, x, y in pts for name, rings in shapes.items() if _brute(x, y, rings)[k]}
        assert _pairs(spark, index, pts, mode) == want


def test_shuffle_join_path_gives_the_same_pairs(spark):
    from fleetlens.plans.batch import district_index
    from fleetlens.sources.tables import observations
    from tests.conftest import data_dir
    folder = data_dir("sf0.01")
    idx = district_index(spark, folder)
    pts = observations(spark, folder).select("id", "lon", "lat")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = assign_districts(pts, idx, COVERS, max_broadcast_cells=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        rows = {(r.id, r.name) for r in shuffled.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert rows == {(r.id, r.name) for r in assign_districts(pts, idx, COVERS).collect()}
