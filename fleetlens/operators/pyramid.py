"""Grids at every zoom level, and an order of cells that keeps neighbours together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.operators.hotspots import kernel_offsets
from fleetlens.session import materialize

FINEST_LEVEL = 10
# Cells may be negative; this moves them into the range that curve_key can interleave.
CELL_ORIGIN = 1 << 30


def curve_key(x: Column, y: Column) -> Column:
    """Place of a cell on the Z-order curve: the bits of both coordinates in turn.

    Rows sorted by it lie in files that each cover a small area, so a reader of one
    rectangle skips most of them by their stored bounds."""
    def spaced(cell: Column) -> Column:
        bits = (cell + CELL_ORIGIN).cast("long")
        for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(kept))
        return bits
    return spaced(x).bitwiseOR(F.shiftleft(spaced(y), 1))


def hilbert_key(x: Column, y: Column, levels: int = 19) -> Column:
    """Place of a cell on the Hilbert curve over ``2 ** levels`` cells a side.

    Unlike the Z-order curve it never jumps, so even a file of few rows covers one compact
    area; it costs more for each row. Cells beyond the square, and missing ones, count as
    those at its edge."""
    def descend(at: Column, side: Column) -> Column:
        right, up = at["x"] >= side, at["y"] >= side
        quarter = F.when(right & up, 2).when(right, 3).when(up, 1).otherwise(0)
        px, py = (F.when(far, at[c] - side).otherwise(at[c]) for c, far in (("x", right), ("y", up)))
        # The two lower quarters are passed through turned, the right one also backwards.
        return F.struct(F.when(up, px).when(right, side - 1 - py).otherwise(py).alias("x"),
                        F.when(up, py).when(right, side - 1 - px).otherwise(px).alias("y"),
                        (at["key"] * 4 + quarter).alias("key"))

    inside = [F.greatest(F.lit(0).cast("long"), F.least(F.lit((1 << levels) - 1).cast("long"), c.cast("long"))).alias(n) for c, n in ((x, "x"), (y, "y"))]
    sides = F.array(*[F.lit(1 << level).cast("long") for level in reversed(range(levels))])
    return F.aggregate(sides, F.struct(*inside, F.lit(0).cast("long").alias("key")), descend, lambda at: at["key"])


def cell_counts(points: DataFrame, cells_per_degree: int, *sums: str) -> DataFrame:
    """``cell_x, cell_y, points`` (and sums of ``sums``) of every cell that holds a point."""
    located = points.where("lon IS NOT NULL AND lat IS NOT NULL")
    cell = [F.floor(F.col(c) * float(cells_per_degree)).alias(name) for c, name in (("lon", "cell_x"), ("lat", "cell_y"))]
    return located.groupBy(*cell).agg(F.count(F.lit(1)).alias("points"), *[F.sum(c).alias(c) for c in sums])


def heatmap_levels(points: DataFrame, finest: int = FINEST_LEVEL, radius: int = 2) -> DataFrame:
    """``level, cell_x, cell_y, points, weight`` for levels 0 to ``finest``, with ``2 ** level`` cells a degree.

    Points are read and counted once, in the finest cells; coarser levels add those up. The
    kernel spans as many cells at every level."""
    finest_cells = cell_counts(points, 1 << finest)
    level = finest_cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level"))
    width = F.expr(f"shiftleft(1L, {finest} - level)")
    cells = (level.groupBy("level", F.floor(F.col("cell_x") / width).alias("x"), F.floor(F.col("cell_y") / width).alias("y"))
             .agg(F.sum("points").alias("n")))
    spread = cells.select("*", F.explode(kernel_offsets(radius)).alias("o"))
    own = F.when((F.col("o.dx") == 0) & (F.col("o.dy") == 0), F.col("n")).otherwise(0)
    return (spread.groupBy("level", (F.col("x") + F.col("o.dx")).alias("cell_x"), (F.col("y") + F.col("o.dy")).alias("cell_y"))
            .agg(F.sum(own).alias("points"), F.sum(F.col("n") * F.col("o.w")).alias("weight")))


def write_levels(levels: DataFrame, folder: str) -> str:
    """One folder per level, its cells in the order of the curve."""
    keyed = levels.withColumn("_key", curve_key(F.col("cell_x"), F.col("cell_y")))
    keyed.repartitionByRange("level", "_key").sortWithinPartitions("level", "_key").drop("_key").write.partitionBy("level").parquet(folder)
    return folder


def read_view(levels: DataFrame, level: int, west: float, south: float, east: float, north: float) -> DataFrame:
    """The cells of one level that touch a rectangle."""
    cells = 1 << level
    inside = [F.col(c).between(F.floor(F.lit(low * cells)), F.floor(F.lit(high * cells))) for c, low, high in (("cell_x", west, east), ("cell_y", south, north))]
    return levels.where((F.col("level") == level) & inside[0] & inside[1])


def hotspot_regions(points: DataFrame, times_mean: int = 4, cells_per_degree: int = 256) -> DataFrame:
    """Dense cells that touch, joined into regions: ``cell_x, cell_y, cells, points, lon, lat``.

    A cell is dense when it holds at least ``times_mean`` times the mean of all non-empty
    cells. A region is named by its smallest cell and has its points' mean position."""
    cells = materialize(cell_counts(points, cells_per_degree, "lon", "lat"), "cells")
    total = cells.agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("cells")).first()
    # One number per cell, in the order of (cell_x, cell_y).
    node = F.shiftleft(F.col("cell_x"), 32) + F.col("cell_y") + CELL_ORIGIN
    dense = materialize(cells.where(F.col("points") * total.cells >= F.lit(times_mean * (total.points or 0))).withColumn("node", node), "dense-cells")
    steps = F.array(*[F.lit((dx << 32) + dy) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    touching = dense.select(F.col("node").alias("a"), F.explode(steps).alias("step")).select("a", (F.col("a") + F.col("step")).alias("b"))
    links = touching.join(dense.select(F.col("node").alias("b")), "b")
    regions = dense.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    return regions.groupBy("component").agg(
        F.min(F.struct("cell_x", "cell_y")).alias("c"), F.count(F.lit(1)).alias("cells"), F.sum("points").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")
    ).select("c.cell_x", "c.cell_y", "cells", F.col("n").alias("points"), (F.col("lon") / F.col("n")).alias("lon"), (F.col("lat") / F.col("n")).alias("lat"))
