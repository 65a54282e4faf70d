"""Mix sources to target weights by repeating or thinning their documents.

Every source gets a target number of words. Each of its documents is then taken
``target / size of the source`` times on average: the whole part for certain, and
the fraction by pivotal rounding. A document with fractional copies meets the smaller
ones, and mass (in words) moves between them at random until one side is whole. So the
words taken stay at the target, and every document keeps its expected share.

Documents that hold a hundredth of their source or more are rounded first. What they take
too much or too little, all the smaller documents of the source make up for.

Rounding works in small groups of one source's documents. Each group leaves at most
one fractional document; these meet again in groups of groups, up to a single one per
source. A source that holds most rows is just more groups. Random choices follow from
the documents' ids, so a rerun takes the same copies.

A null text has no words; a null source is a source of its own, ordered last. Rows
that repeat are mixed each. An empty table gives no rows.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import broadcast_if_small, materialize

MAX_REPEATS = 3
GROUP_ROWS = 512
# Documents with at least this part of their source's words are rounded before the others.
LARGE_PART = 100
FAN_IN = 64
MAX_BROADCAST_SOURCES = 1_000_000


def fill_targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what a source can't give goes to the others by weight."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    cap, targets, total = max_repeats * size, np.zeros(len(size)), float(size.sum())
    open_ = np.ones(len(size), dtype=bool)
    while open_.any():
        share = (total - cap[~open_].sum()) * weight / weight[open_].sum()
        above = open_ & (share > cap)
        if not above.any():
            targets[open_] = share[open_]
            break
        open_ &= ~above
    targets[~open_] = cap[~open_]
    return targets.tolist()


def source_targets(sized: DataFrame, weights: dict[str | None, float] | None, max_repeats: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``source_rows`` and ``target``.

    Without ``weights``, sources in code point order weigh 1, 2, 3, 1, 2, 3 and so on."""
    rows = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    given = [1.0 + k % 3 if weights is None else float(weights.get(r[0], 0)) for k, r in enumerate(rows)]
    targets = fill_targets([r[1] for r in rows], given, max_repeats) if any(given) else [0.0] * len(rows)
    return sized.sparkSession.createDataFrame([(r[0], r[1], r[2], t) for r, t in zip(rows, targets)],
                                              "source string, source_size long, source_rows long, target double")


def pivot(group: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group, leaving at most one (``extra`` stays null there).

    From the largest down, each document trades mass with all smaller ones at once, each of
    them moving as far as it could in either direction, until the document is whole. So the
    one left open is mostly the smallest, and so is its rounding error."""
    group = group.sort_values(["size", "draw"], ascending=[False, True], kind="stable").reset_index(drop=True)
    fraction, words = group["fraction"].to_numpy(float).copy(), group["size"].to_numpy(float)
    random = np.random.default_rng(group["draw"].to_numpy(np.int64).view(np.uint64))
    empty = words == 0  # no words to move
    fraction[empty] = np.where((fraction > 0) & (fraction < 1), random.random(len(words)) < fraction, fraction)[empty]
    for k in range(len(words)):
        while 0 < fraction[k] < 1:
            rest = k + 1 + np.flatnonzero((fraction[k + 1:] > 0) & (fraction[k + 1:] < 1))
            if not len(rest):
                break
            step = np.minimum(fraction[rest], 1 - fraction[rest])
            held = float(step @ words[rest])
            gain, loss = min((1 - fraction[k]) * words[k], held), min(fraction[k] * words[k], held)
            moved = gain if random.random() * (gain + loss) < loss else -loss
            fraction[k] += moved / words[k]
            fraction[rest] -= step * (moved / held)
            fraction = np.where(fraction < 1e-9, 0, np.where(fraction > 1 - 1e-9, 1, fraction))
    group["fraction"] = fraction
    group["extra"] = pd.array(np.where((fraction > 0) & (fraction < 1), -1, fraction).astype(np.int64), dtype="Int64")
    group.loc[group["extra"] < 0, "extra"] = pd.NA
    return group


def _split_ratio(ratio: F.Column, rows: DataFrame) -> DataFrame:
    """Add whole copies, the fraction to round and the random choices of a document."""
    return (rows.withColumn("whole", F.floor(ratio)).withColumn("fraction", ratio - F.col("whole"))
            .withColumn("chance", F.pmod(F.xxhash64("draw", F.lit(1)), F.lit(1 << 40)) / F.lit(float(1 << 40))).withColumn("extra", F.lit(None).cast("long")))


def _settled(rows: DataFrame) -> DataFrame:
    """Rows that are still fractional, decided by chance."""
    return rows.withColumn("extra", F.coalesce("extra", (F.col("chance") < F.col("fraction")).cast("long")))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, *, max_repeats: int = MAX_REPEATS,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
    words = F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]++"))
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.cast("long").alias("size"),
                                    F.xxhash64(id_col, text_col, F.lit("mix")).alias("draw")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, max_repeats), "mix-targets")
    largest = targets.agg(F.max("source_rows")).first()[0] or 1
    known = broadcast_if_small(targets.withColumnRenamed("source", "s"), MAX_BROADCAST_SOURCES)
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    large = (F.col("size") > 0) & (F.col("size") * LARGE_PART >= F.col("source_size"))

    ratio = F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size"))
    first = _split_ratio(ratio, rows.where(large)).withColumn("bucket", F.lit(0).cast("long"))
    first = materialize(_settled(first.groupBy("source", "bucket").applyInPandas(pivot, first.schema)), "mix-large")
    taken = first.groupBy(F.col("source").alias("s")).agg(F.sum((F.col("whole") + F.col("extra")) * F.col("size")).alias("taken"), F.sum("size").alias("held"))

    rest = rows.where(~large).join(broadcast_if_small(taken, MAX_BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("s")), "left").fillna(0, ["taken", "held"])
    open_size = F.col("source_size") - F.col("held")
    ratio = F.when(open_size > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), (F.col("target") - F.col("taken")) / open_size))).otherwise(1.0)
    level = _split_ratio(ratio, rest).drop("s", "taken", "held").withColumn("bucket", F.pmod("draw", F.ceil(F.col("source_rows") / GROUP_ROWS)))
    done = first
    for _ in range(2 + max(0, ceil(log(max(1, largest / GROUP_ROWS), FAN_IN)))):
        rounded = materialize(level.groupBy("source", "bucket").applyInPandas(pivot, level.schema), "mix-rounded")
        done = done.unionByName(rounded.where("extra is not null"))
        level = rounded.where("extra is null").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    return done.unionByName(_settled(level)).select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")


def apply_mix(docs: DataFrame, weights: dict[str | None, float] | None = None, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, zero times included."""
    copies = mix_sources(docs, weights, id_col=id_col, **options).groupBy(F.col("id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return (named.join(copies, F.col(f"row.{id_col}").eqNullSafe(F.col("mixed_id"))).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
