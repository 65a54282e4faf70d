"""Point-in-district joins as a grid equi-join.

Catalyst plans a spatial predicate as a nested-loop join, which compares every
point with every district edge. Instead, each district outline is rasterised
once into grid cells of ``1 / cells_per_degree`` degrees:

* a cell that no edge touches is either wholly inside or wholly outside the
  district; inside cells are kept as *full* and need no geometry test;
* a cell that an edge may touch is a *boundary* cell. A horizontal ray cast
  from one of its points meets only edges of its latitude band: those reaching
  the cell's column are kept and tested exactly; those wholly to the right
  reduce to a crossing parity plus the few endpoint latitudes in the band
  where that parity flips.

The index holds one row per cell with the candidate districts of that cell, so
a point meets at most one index row: the join is an equi-join on the point's
cell that never multiplies points, and the index (whose size depends only on
the district outlines, not on the observations) is broadcast after a size
check. Exact tests use integer-free cross products with no division, so points
exactly on an edge or vertex are classified exactly for coordinates that are
binary fractions.

Two predicates are offered:

* ``contains``: interior only; points on an edge or vertex, or in a hole, do
  not match;
* ``covers``: interior or boundary; a point on a shared border matches both
  districts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import broadcast_if_small, materialize

CELLS_PER_DEGREE = 512
# Largest number of index cells that is broadcast; above it the join shuffles
# on the cell key (adaptive execution splits skewed cells).
MAX_BROADCAST_CELLS = 1_000_000

CONTAINS = "contains"
COVERS = "covers"


def district_edges(shapes: DataFrame) -> DataFrame:
    """One row per outline segment: ``name, x1, y1, x2, y2``.

    Every ring is closed (a closing segment is added when the last vertex
    differs from the first) and zero-length segments are dropped.
    """
    rings = shapes.where(F.col("geometry").isNotNull()).select(
        "name", F.explode(F.flatten("geometry")).alias("ring"))
    n = F.size("ring")

    def seg(i):
        return F.struct(F.col("ring")[i][0].alias("x1"), F.col("ring")[i][1].alias("y1"),
                        F.col("ring")[i + 1][0].alias("x2"), F.col("ring")[i + 1][1].alias("y2"))

    inner = F.when(n >= 2, F.transform(F.sequence(F.lit(0), n - 2), seg))
    closing = F.struct(F.col("ring")[n - 1][0].alias("x1"), F.col("ring")[n - 1][1].alias("y1"),
                       F.col("ring")[0][0].alias("x2"), F.col("ring")[0][1].alias("y2"))
    closed = F.col("ring")[0] == F.col("ring")[n - 1]
    segs = F.when(n < 2, F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")) \
        .when(closed, inner).otherwise(F.concat(inner, F.array(closing)))
    e = rings.select("name", F.explode(segs).alias("e")).select("name", "e.*")
    return e.where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))


def ray_stats(edges: Column, x: Column, y: Column, finish=None) -> Column:
    """Fold over edges for a point: ``n`` counts edges crossed by the ray towards
    +x and ``on`` is true when the point lies on an edge or vertex. ``finish``
    maps the final ``struct(n, on)`` to the result (the struct by default)."""
    def step(acc, e):
        a, b, c, d = e["x1"], e["y1"], e["x2"], e["y2"]
        cross = (c - a) * (y - b) - (x - a) * (d - b)
        on = ((cross == 0) & (x >= F.least(a, c)) & (x <= F.greatest(a, c))
              & (y >= F.least(b, d)) & (y <= F.greatest(b, d)))
        crosses = ((b > y) != (d > y)) & ((cross > 0) == (d > b))
        return F.struct((acc["n"] + F.when(crosses, 1).otherwise(0)).alias("n"),
                        (acc["on"] | on).alias("on"))

    start = F.struct(F.lit(0).alias("n"), F.lit(False).alias("on"))
    if finish is None:
        return F.aggregate(edges, start, step)
    return F.aggregate(edges, start, step, finish)


_NO_EDGES = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _on_edge(e, x: Column, y: Column) -> Column:
    a, b, c, d = e["x1"], e["y1"], e["x2"], e["y2"]
    return (((c - a) * (y - b) - (x - a) * (d - b) == 0) & (x >= F.least(a, c)) & (x <= F.greatest(a, c))
            & (y >= F.least(b, d)) & (y <= F.greatest(b, d)))


def _crosses(e, x: Column, y: Column) -> Column:
    a, b, c, d = e["x1"], e["y1"], e["x2"], e["y2"]
    return ((b > y) != (d > y)) & ((((c - a) * (y - b) - (x - a) * (d - b)) > 0) == (d > b))


def _edge_counts(es: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """``(on, n)`` for a point: on an edge (stops at the first hit), and how many
    edges its ray crosses (an integer fold)."""
    on = F.exists(es, lambda e: _on_edge(e, x, y))
    n = F.aggregate(es, F.lit(0), lambda acc, e: acc + F.when(_crosses(e, x, y), 1).otherwise(0))
    return on, n


def _toggles_passed(toggles: Column, y: Column) -> Column:
    """How many of the sorted, distinct ``toggles`` are <= ``y`` (compiled array functions)."""
    ts = F.coalesce(toggles, F.array().cast("array<double>"))
    position = F.array_position(F.sort_array(F.array_union(ts, F.array(y))), y)
    return (position - 1 + F.when(F.array_contains(ts, y), 1).otherwise(0)).cast("int")


def point_matches(full: Column, edges: Column, x: Column, y: Column, mode: str,
                  parity: Column | None = None, toggles: Column | None = None) -> Column:
    """Whether a point of the cell lies in the district under ``mode``.

    ``edges`` are the district edges reaching the cell. Edges wholly to the
    right of the cell are summarised by ``parity`` (crossings they give at the
    bottom of the cell's band) and ``toggles`` (endpoint latitudes inside the
    band where that parity flips, distinct and sorted).
    """
    on, n = _edge_counts(F.coalesce(edges, F.array().cast(_NO_EDGES)), x, y)
    if parity is not None:
        n = n + F.coalesce(parity, F.lit(0))
    if toggles is not None:
        n = n + _toggles_passed(toggles, y)
    odd = (n % 2) == 1
    if mode == CONTAINS:
        test = ~on & odd
    elif mode == COVERS:
        test = on | odd
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return full | test


def _flips(latitudes: Column) -> Column:
    """Latitudes that occur an odd number of times, distinct and sorted: equal
    latitudes flip the parity back and cancel."""
    odd = F.filter(latitudes, lambda t: (F.size(F.filter(latitudes, lambda u: u == t)) % 2) == 1)
    return F.sort_array(F.array_distinct(odd))


def build_district_index(shapes: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Grid index of district outlines: ``cell_x, cell_y, entries``.

    ``entries`` is ``array<struct<name, full, edges>>`` with one element per
    district that may hold points of the cell. The result is written to the
    shared work folder, so later joins neither recompute it nor carry its lineage.
    """
    r = float(cells_per_degree)
    e = district_edges(shapes).select(
        "name", "x1", "y1", "x2", "y2",
        F.least("x1", "x2").alias("xmin"), F.greatest("x1", "x2").alias("xmax"),
        F.least("y1", "y2").alias("ymin"), F.greatest("y1", "y2").alias("ymax"))

    # Latitude bands whose closed extent meets each edge.
    banded = e.withColumn("cy", F.explode(F.sequence(
        (F.ceil(F.col("ymin") * r) - 1).cast("long"), F.floor(F.col("ymax") * r).cast("long"))))
    band_lo = F.greatest(F.col("ymin"), F.col("cy") / r)
    band_hi = F.least(F.col("ymax"), (F.col("cy") + 1) / r)

    def x_at(yv):
        return F.col("x1") + (yv - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))

    flat = F.col("y1") == F.col("y2")
    xa = F.when(flat, F.col("xmin")).otherwise(x_at(band_lo))
    xb = F.when(flat, F.col("xmax")).otherwise(x_at(band_hi))
    lo = F.greatest(F.floor(F.least(xa, xb) * r) - 2, F.ceil(F.col("xmin") * r) - 1).cast("long")
    hi = F.least(F.floor(F.greatest(xa, xb) * r) + 1, F.floor(F.col("xmax") * r)).cast("long")
    boundary = (banded.select("name", "cy", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("cx"))
                .distinct())

    edge = F.struct("x1", "y1", "x2", "y2")
    band_edges = banded.groupBy("name", "cy").agg(F.collect_list(edge).alias("band"))

    # Every cell of each district's bounding box.
    box = e.groupBy("name").agg(F.min("xmin").alias("bx0"), F.max("xmax").alias("bx1"),
                                F.min("ymin").alias("by0"), F.max("ymax").alias("by1"))
    cells = (box.select("name",
                        F.explode(F.sequence((F.ceil(F.col("bx0") * r) - 1).cast("long"),
                                             F.floor(F.col("bx1") * r).cast("long"))).alias("cx"),
                        F.sequence((F.ceil(F.col("by0") * r) - 1).cast("long"),
                                   F.floor(F.col("by1") * r).cast("long")).alias("cys"))
             .select("name", "cx", F.explode("cys").alias("cy")))

    # Cells no edge touches: inside when their centre is inside.
    clean = cells.join(boundary, ["name", "cx", "cy"], "left_anti").join(band_edges, ["name", "cy"], "left")
    centre = ray_stats(F.coalesce(F.col("band"), F.array().cast(_NO_EDGES)),
        (F.col("cx") + 0.5) / r, (F.col("cy") + 0.5) / r)
    full = (clean.where((centre["n"] % 2) == 1)
            .select("cx", "cy", F.struct(F.col("name"), F.lit(True).alias("full"),
                                         F.lit(None).cast(_NO_EDGES).alias("edges"),
                                         F.lit(None).cast("int").alias("parity"),
                                         F.lit(None).cast("array<double>").alias("toggles")).alias("entry")))

    # Boundary cells keep the band's edges that reach the cell's columns. Edges
    # wholly right of the cell cross the ray at height y exactly when one of
    # their latitudes is <= y and the other is not, so they reduce to a parity
    # at the band's bottom plus the endpoint latitudes inside the band.
    x_left, x_right = F.col("cx") / r, (F.col("cx") + 1) / r
    y_bottom, y_top = F.col("cy") / r, (F.col("cy") + 1) / r
    right = F.filter("band", lambda s: F.least(s["x1"], s["x2"]) > x_right)
    ends = F.flatten(F.transform(right, lambda s: F.array(s["y1"], s["y2"])))
    part = (boundary.join(band_edges, ["name", "cy"])
            .select("cx", "cy", F.struct(
                F.col("name"), F.lit(False).alias("full"),
                F.transform(F.filter("band", lambda s: (F.greatest(s["x1"], s["x2"]) >= x_left)
                                     & (F.least(s["x1"], s["x2"]) <= x_right)),
                            lambda s: F.struct(s["x1"], s["y1"], s["x2"], s["y2"])).alias("edges"),
                (F.size(F.filter(ends, lambda t: t <= y_bottom)) % 2).cast("int").alias("parity"),
                _flips(F.filter(ends, lambda t: (t > y_bottom) & (t < y_top))).alias("toggles"))
                .alias("entry")))

    index = (full.unionByName(part).groupBy("cx", "cy")
             .agg(F.collect_list("entry").alias("entries"))
             .select(F.col("cx").alias("cell_x"), F.col("cy").alias("cell_y"), "entries"))
    return materialize(index, "district_index")


def with_cell(points: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    r = float(cells_per_degree)
    return (points.withColumn("cell_x", F.floor(F.col("lon") * r))
            .withColumn("cell_y", F.floor(F.col("lat") * r)))


def _indexed(points: DataFrame, index: DataFrame, how: str, cells_per_degree: int,
             max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    idx = broadcast_if_small(index, max_broadcast_cells)
    return with_cell(points, cells_per_degree).join(idx, ["cell_x", "cell_y"], how).drop("cell_x", "cell_y")


def matched_names(mode: str) -> Column:
    """Names of the districts of ``entries`` that hold the row's point under ``mode``.

    The common case, a cell wholly inside one district, is answered by plain
    compiled expressions; only other cells run the (interpreted) array fold.
    """
    only = F.col("entries")[0]
    single_full = (F.size("entries") == 1) & only["full"]
    hits = F.filter(F.col("entries"),
                    lambda ent: point_matches(ent["full"], ent["edges"], F.col("lon"), F.col("lat"), mode,
                                              ent["parity"], ent["toggles"]))
    return F.when(single_full, F.array(only["name"])).otherwise(F.transform(hits, lambda ent: ent["name"]))


def assign_districts(points: DataFrame, index: DataFrame, mode: str = CONTAINS,
                     cells_per_degree: int = CELLS_PER_DEGREE,
                     max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Inner spatial join: one row per (point row, district holding it), column ``name`` added.

    Rows without a point, or in no district, give no rows; a point in two
    districts gives two rows. The join uses the index flattened to one row per
    (cell, district), and keeps a pair when the cell lies wholly inside the
    district or the edge test holds; the compiled ``OR`` skips the edge test
    for whole cells, which hold most points.
    """
    flat = index.select("cell_x", "cell_y", F.inline("entries"))
    idx = broadcast_if_small(flat, max_broadcast_cells)
    located = with_cell(points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), cells_per_degree)
    j = located.join(idx, ["cell_x", "cell_y"])
    return (j.where(point_matches(F.col("full"), F.col("edges"), F.col("lon"), F.col("lat"), mode,
                                  F.col("parity"), F.col("toggles")))
            .select(*points.columns, "name"))


def flag_covered(points: DataFrame, index: DataFrame, mode: str = COVERS,
                 cells_per_degree: int = CELLS_PER_DEGREE,
                 max_broadcast_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Every point row once, with ``in_district`` true when some district holds it.

    Rows without a point get null.
    """
    j = _indexed(points, index, "left", cells_per_degree, max_broadcast_cells)
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    flag = F.when(located, F.coalesce(F.size(matched_names(mode)) > 0, F.lit(False)))
    return j.select(*points.columns, flag.alias("in_district"))
