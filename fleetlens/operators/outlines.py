"""District outlines over time: every outline a district has had, and which one held when.

The feed is answered once a day and outlines seldom change, so the history is small: one row
per district and change. Points are tested against all outlines of their district at once and
keep the one valid at their own time, so late and early rows are placed alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.spatial import CONTAINS, assign_districts, build_district_index
from fleetlens.session import materialize
from fleetlens.sources.feeds import district_geojson_parse


def fetched_outlines(responses: DataFrame) -> DataFrame:
    """``name, valid_from, geometry``: the outline each fetch time leaves for the districts it lists.

    Answers of one fetch time apply in the order of their text, entries in list order."""
    by_text = Window.partitionBy("fetched_at").orderBy("body")
    numbered = responses.select("fetched_at", "body", F.dense_rank().over(by_text).alias("answer"))
    parsed = district_geojson_parse(numbered, "answer").where(F.col("geometry").isNotNull())
    last = F.max_by("geometry", F.struct("answer", "position"))
    return parsed.groupBy("name", F.col("fetched_at").alias("valid_from")).agg(last.alias("geometry"))


def outline_history(held: DataFrame, fetched: DataFrame) -> DataFrame:
    """``name, version, valid_from, valid_to, geometry`` after applying fetched outlines to ``held``.

    ``held`` is an earlier history, or the district table with a null ``valid_from``. An
    outline equal to the one before it begins no version, so applying answers again changes nothing."""
    columns = ["name", "valid_from", "geometry"]
    known = held.select(*columns, F.lit(0).alias("source")).union(fetched.select(*columns, F.lit(1)))
    last = F.max_by("geometry", "source")
    at_each_time = known.groupBy("name", "valid_from").agg(last.alias("geometry"))
    in_order = Window.partitionBy("name").orderBy(F.col("valid_from").asc_nulls_first())
    first = F.row_number().over(in_order) == 1
    changed = at_each_time.withColumn("begins", first | ~F.col("geometry").eqNullSafe(F.lag("geometry").over(in_order))).where("begins")
    return changed.select("name", F.row_number().over(in_order).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"), "geometry")


def index_history(history: DataFrame) -> DataFrame:
    """Grid index of all outlines of a history, each under its district's name and validity times."""
    validity = F.to_json(F.struct("name", "version", F.unix_micros("valid_from").alias("from"), F.unix_micros("valid_to").alias("to")))
    return build_district_index(history.select(validity.alias("name"), "geometry"))


def assign_valid_districts(points: DataFrame, index: DataFrame, at: str) -> DataFrame:
    """One row per point and district that held it at the time in column ``at``: adds ``name`` and ``version``."""
    found = assign_districts(points, index, CONTAINS)
    held = F.from_json("name", "name string, version int, `from` bigint, `to` bigint")
    when = F.unix_micros(at)
    valid = F.coalesce(when >= F.col("v.from"), F.lit(True)) & F.coalesce(when < F.col("v.to"), F.lit(True))
    return found.withColumn("v", held).where(valid).select(*points.columns, "v.name", "v.version")


def history_of(districts: DataFrame, responses: DataFrame) -> DataFrame:
    """The outline history of a district table (``name, geometry``) under all landed feed answers."""
    held = districts.select("name", F.lit(None).cast("timestamp").alias("valid_from"), "geometry")
    return materialize(outline_history(held, materialize(fetched_outlines(responses), "fetched-outlines")), "outline-history")
