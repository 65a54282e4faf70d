"""Geometry as native column expressions.

Points are two double columns (lon, lat). A multipolygon is
``array<array<array<array<double>>>>``: parts, rings, vertices, ``[lon, lat]``;
ring 0 of a part is its shell and further rings are holes. All arithmetic is
planar, in degrees. Every function here builds a Catalyst expression, so it
runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.ArrayType(T.DoubleType())
RING = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT_RE = r"^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$"


def point_from_wkt(wkt: Column | str) -> Column:
    """``POINT(lon lat)`` text to ``struct<lon double, lat double>``.

    Null, malformed or non-numeric text gives null for both coordinates. The
    canonical spelling (one space, no padding) is split with plain string
    functions; any other spelling goes through the full pattern.
    """
    wkt = F.col(wkt) if isinstance(wkt, str) else wkt
    body = F.substring(wkt, 7, F.length(wkt) - 7)
    canonical = (wkt.startswith("POINT(") & wkt.endswith(")")
                 & ((F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))) == 1))
    lon_fast = F.substring_index(body, " ", 1).try_cast("double")
    lat_fast = F.substring_index(body, " ", -1).try_cast("double")
    lon_slow = F.regexp_extract(wkt, _POINT_RE, 1).try_cast("double")
    lat_slow = F.regexp_extract(wkt, _POINT_RE, 2).try_cast("double")
    lon = F.when(canonical, lon_fast).otherwise(lon_slow)
    lat = F.when(canonical, lat_fast).otherwise(lat_slow)
    return F.struct(F.when(lat.isNotNull(), lon).alias("lon"), F.when(lon.isNotNull(), lat).alias("lat"))


def with_point(df, location: str = "location"):
    """Add ``lon`` and ``lat`` parsed from a WKT point column."""
    p = point_from_wkt(location)
    return df.withColumn("_pt", p).withColumn("lon", F.col("_pt.lon")) \
             .withColumn("lat", F.col("_pt.lat")).drop("_pt")


def double_text(c: Column) -> Column:
    """Decimal text of a double that reads back to the same value (103.8, 1.30298)."""
    return c.cast("string")


def point_to_wkt(lon: Column, lat: Column) -> Column:
    """``POINT(lon lat)``; null when either coordinate is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("POINT("), double_text(lon), F.lit(" "), double_text(lat), F.lit(")")))


def make_point(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """Point geometry as ``struct<lon, lat, srid>``; null when either coordinate is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("lon"), lat.alias("lat"), F.lit(srid).alias("srid")))


def point_to_ewkt(lon: Column, lat: Column, srid: int = 4326) -> Column:
    """``SRID=4326;POINT(lon lat)`` text, as a spatial database accepts it."""
    return F.concat(F.lit(f"SRID={srid};"), point_to_wkt(lon, lat))


def multipolygon_from_wkt(wkt: Column | str) -> Column:
    """``MULTIPOLYGON(((x y, ...), (hole)), ((...)))`` (or ``POLYGON``) to nested arrays.

    Coordinate pairs become ``[x,y]``, parentheses become brackets and the
    result is read with ``from_json``, so values and order are kept exactly.
    Null or malformed text gives null.
    """
    wkt = F.col(wkt) if isinstance(wkt, str) else wkt
    text = F.trim(wkt)
    upper = F.upper(text)
    is_multi = upper.startswith("MULTIPOLYGON")
    is_poly = upper.startswith("POLYGON")
    body = F.regexp_replace(text, r"^(?i:MULTIPOLYGON|POLYGON)\s*", "")
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    as_json = F.translate(F.regexp_replace(pairs, r"\s+", ""), "()", "[]")
    multi = F.from_json(as_json, MULTIPOLYGON)
    single = F.from_json(as_json, POLYGON)
    geom = F.when(is_multi, multi).when(is_poly, F.array(single))
    return F.when(is_well_formed(geom), geom)


def is_well_formed(geom: Column) -> Column:
    """True when no part, ring, vertex or coordinate is null and every vertex has two numbers."""
    return geom.isNotNull() & F.forall(
        geom, lambda part: part.isNotNull() & F.forall(
            part, lambda ring: ring.isNotNull() & F.forall(
                ring, lambda v: v.isNotNull() & (F.size(v) == 2)
                & v[0].isNotNull() & v[1].isNotNull())))


def multipolygon_from_geojson(text: Column | str) -> Column:
    """GeoJSON ``MultiPolygon`` or ``Polygon`` text to nested arrays.

    A Polygon is wrapped as a one-part multipolygon. Invalid JSON, another
    type, or coordinates of the wrong depth give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    head = F.from_json(text, "type string, coordinates string, _corrupt string",
                       {"columnNameOfCorruptRecord": "_corrupt"})
    coords = F.when(head["_corrupt"].isNull(), head["coordinates"])
    multi = F.from_json(coords, MULTIPOLYGON)
    single = F.from_json(coords, POLYGON)
    geom = (F.when(head["type"] == "MultiPolygon", multi)
            .when(head["type"] == "Polygon", F.array(single)))
    return F.when(is_well_formed(geom), geom)


def all_vertices(geom: Column) -> Column:
    """Every vertex of every ring of every part, as one flat array."""
    return F.flatten(F.flatten(geom))


def bounds(geom: Column) -> Column:
    """``struct(min_lon, min_lat, max_lon, max_lat)`` over all vertices."""
    vs = all_vertices(geom)
    xs = F.transform(vs, lambda v: v[0])
    ys = F.transform(vs, lambda v: v[1])
    return F.struct(F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
                    F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def ring_count(geom: Column) -> Column:
    """Total number of rings over all parts (0 for null)."""
    return F.coalesce(F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.size(part)), F.lit(0))


def multipolygon_to_wkt(geom: Column) -> Column:
    """Nested arrays back to ``MULTIPOLYGON`` WKT text."""
    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(
            F.transform(ring, lambda v: F.concat(double_text(v[0]), F.lit(" "), double_text(v[1]))), ","),
            F.lit(")"))

    def part_text(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_text), ","), F.lit(")"))

    return F.concat(F.lit("MULTIPOLYGON("), F.array_join(F.transform(geom, part_text), ","), F.lit(")"))


def multipolygon_geojson(geom: Column) -> Column:
    """GeoJSON geometry text ``{"type":"MultiPolygon","coordinates":...}``."""
    return F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), geom.alias("coordinates")))


def in_service_area(lon: Column, lat: Column,
                    west: float = 103.51461, south: float = 1.099306,
                    east: float = 104.162353, north: float = 1.587878) -> Column:
    """Inside the map's service rectangle, bounds included (defaults: the city's view box)."""
    return lon.between(west, east) & lat.between(south, north)
