"""Jaccard self-join of documents on word n-grams: near-duplicate classes.

Each document is the set of its distinct word n-grams (shingles). Two documents
link when their sets' Jaccard similarity reaches a threshold, and linked documents
form classes. The join never compares all pairs:

1. Equal sets collapse to one representative before anything else.
2. Shingles are ordered rarest first. Two similar sets must share one of the first
   few shingles of that order (the prefix), so candidates meet on those alone. The
   order comes from a count table of fixed size; any order gives the same result.
3. Candidates pass a length filter, a positional filter (what can still match after
   the shared shingle) and a suffix filter (bitmaps of the sets' parities bound the
   number of differing shingles from below).
4. Each remaining pair is verified once, on the sets themselves.

Large groups of near copies share the same prefix shingles. There every member first
meets only one leader; after that, only members outside the leader's class meet the
rest. Pairs inside a class cannot change the classes and are never formed. Two near
copies share dozens of prefix shingles: they are paired at one of them, and skipped
where one of the last few before it, which both hold, has brought them together already.

Null and word-free texts have empty sets and link with nothing. A document with fewer
words than the n-gram has its whole word sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb
from fleetlens.operators.components import connected_components
from fleetlens.session import broadcast_if_small, materialize, small_batches

NGRAM = 5
SIMILAR_PERCENT = 80
# Slots of the count table behind the rare-first order.
COUNT_SLOTS = 1 << 21
MAX_BROADCAST_IDS = 1_000_000
# Bytes of text that are cut into shingles at a time; the arrays made of them take over 50 times as much.
BLOCK_TEXT = 1 << 19
# Counters that the bitmaps of some rows are made from at a time.
BITMAP_COUNTERS = 1 << 20
# Cells of the bitmaps that candidates are compared on within the join, and before their whole sets travel.
CELLS, FINE_CELLS = 1024, 4096
# Preceding shared shingles that a row carries to tell whether a pair has met before.
EARLIER = 4
SIGNATURE = [f"s{k}" for k in range(CELLS // 64)]
_U = np.uint64


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, joined, and each row's range."""
    words = tb.words_of(data, bounds, tb.SPACED, fold_case=True)
    hashes, first = tb.window_hashes(words, n)
    rows = words.rows[first]
    counts = words.counts
    parts, owners = [hashes], [rows]
    for size in range(1, n):
        short, at = tb.window_hashes(words, size)
        own = words.rows[at]
        whole = counts[own] == size
        parts.append(short[whole])
        owners.append(own[whole])
    hashes, rows = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[by_row(rows[order], len(bounds))]
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    return hashes, np.searchsorted(rows, np.arange(len(bounds)))


def by_row(rows: np.ndarray, n: int) -> np.ndarray:
    """Stable order by row; few rows sort by radix."""
    return np.argsort(rows.astype(np.uint16) if n < 65536 else rows, kind="stable")


def parity_bits(sets: np.ndarray, at: np.ndarray, cells: int) -> np.ndarray:
    """Per row, packed bits: whether an odd number of the set's members fall in each cell.

    Two rows' bits differ in no more cells than their sets differ in members."""
    out = np.empty((len(at) - 1, cells // 8), dtype=np.uint8)
    step = BITMAP_COUNTERS // cells
    for first in range(0, len(out), step):
        end = min(first + step, len(out))
        rows = np.repeat(np.arange(end - first), np.diff(at[first:end + 1]))
        cell = (sets[at[first]:at[end]] % _U(cells)).astype(np.int64)
        odd = np.bincount(rows * cells + cell, minlength=(end - first) * cells) & 1
        out[first:end] = np.packbits(odd.astype(np.uint8)).reshape(-1, cells // 8)
    return out


def _count_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the shingles of each slot of the count table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in tb.text_blocks(batch.column(0), BLOCK_TEXT):
                slots = np.sort((shingle_sets(data, bounds, n)[0] >> _U(20)).astype(np.uint32) % np.uint32(COUNT_SLOTS))
                cut = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]]) if len(slots) else np.zeros(0, np.int64)
                total[slots[cut]] += np.diff(np.r_[cut, len(slots)])
        # Only slots that stand out change the order, so low counts need not travel.
        seen = np.flatnonzero(total > 2 * total.mean() + 4)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNT_SLOTS, dtype=np.uint8)
    table[rows.column("slot").to_numpy()] = np.minimum(np.log2(rows.column("n").to_numpy()) * 4, 255).astype(np.uint8)
    return table


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Per document: set size, set key (two independent 64-bit sums) and parity bitmap."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(1), BLOCK_TEXT):
                sets, at = shingle_sets(data, bounds, n)
                sums = [np.concatenate([[_U(0)], np.cumsum(h, dtype=np.uint64)]) for h in (sets, tb.mix(sets + _U(77)))]
                keys = [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(at), pa.int64()), *map(pa.array, keys),
                     *map(pa.array, parity_bits(sets, at, CELLS).view(np.int64).T)],
                    names=["id", "size", "k1", "k2", *SIGNATURE])

    return docs.select("id", "text").mapInArrow(describe, ", ".join(f"{c} long" for c in ("id", "size", "k1", "k2", *SIGNATURE)))


def _prefixes(docs: DataFrame, n: int, percent: int, table: Broadcast) -> DataFrame:
    """``(id, size, shingle, place)`` for the rarest shingles of each set."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in tb.text_blocks(batch.column(1), BLOCK_TEXT):
                sets, at = shingle_sets(data, bounds, n)
                sizes = np.diff(at)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                common = table.value[(sets >> _U(20)).astype(np.uint32) % np.uint32(COUNT_SLOTS)]
                order = np.argsort(common, kind="stable")  # ties keep the sets' order by hash
                order = order[by_row(rows[order], len(at))]
                place = np.arange(len(sets)) - np.repeat(at[:-1], sizes)
                inside = place < np.repeat(sizes - -(-sizes * percent // 100) + 1, sizes)
                ids = np.asarray(batch.column(0))[first + rows[inside]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(np.repeat(sizes, sizes)[inside], pa.int32()),
                     pa.array(sets[order][inside].view(np.int64)), pa.array(place[inside], pa.int32())],
                    names=["id", "size", "shingle", "place"])

    return docs.select("id", "text").mapInArrow(prefixes, "id long, size int, shingle long, place int")


def _may_match(percent: int, positions: bool) -> F.Column:
    """Length, positional and suffix filters for sides ``a`` and ``b``.

    Similar sets share at least ``p / (100 + p)`` of their summed sizes, so they differ
    in at most ``(100 - p) / (100 + p)`` of them."""
    total = F.col("a.size") + F.col("b.size")
    passes = ((100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")))
    if positions:
        rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
        before = F.least("a.place", "b.place")
        return passes & ((100 + percent) * (rest + before) >= percent * total)
    differing = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in SIGNATURE), F.lit(0))
    return passes & ((100 + percent) * differing <= (100 - percent) * total)


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity.

    The sets of the documents concerned are cut again from their texts. Finer bitmaps
    drop most of the pairs that fall short; the sets of the others meet and are counted."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "join-candidates")
    texts = docs.select("id", "text").join(broadcast_if_small(ids, MAX_BROADCAST_IDS), "id", "left_semi")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(1), BLOCK_TEXT):
                sets, at = shingle_sets(data, bounds, n)
                column = pa.Array.from_buffers(pa.large_binary(), end - first,
                                               [None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(sets))])
                bits = [x.tobytes() for x in parity_bits(sets, at, FINE_CELLS)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(np.diff(at), pa.int64()),
                                                  pa.array(bits, pa.binary()), column.cast(pa.binary())], names=["id", "size", "bits", "members"])

    sets = materialize(texts.mapInArrow(cut, "id long, size long, bits binary, members binary"), "join-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, FINE_CELLS // 64) for c in (3, 4))
            differing = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differing <= (100 - percent) * np.asarray(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(near))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("size").alias("m"), F.col("bits").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("size").alias("n"), F.col("bits").alias("y")), "b"))
    pairs = materialize(both.select("a", "b", F.col("m") + F.col("n"), "x", "y").mapInArrow(compare, "a long, b long"), "join-near-pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, dtype=bool)
            for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                good[k] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good))

    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b").select("a", "b", "x", "y"))
    return materialize(joined.mapInArrow(verify, "a long, b long"), "join-links")


@small_batches
def similar_classes(docs: DataFrame, *, n: int = NGRAM, percent: int = SIMILAR_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``size`` of its shingle set and ``component``, the
    smallest id it reaches over links (itself included). Ids are integers; rows that share
    an id are one document and should hold the same text. Rows without an id link with nothing
    and have no component."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    docs, nameless = rows.where("id IS NOT NULL"), _describe(rows.where("id IS NULL"), n)
    described = materialize(_describe(docs, n), "join-described")
    firsts = described.where("size > 0").groupBy("k1", "k2", "size").agg(
        F.min("id").alias("id"), *(F.min(s).alias(s) for s in SIGNATURE))
    firsts = materialize(firsts, "join-representatives")
    table = docs.sparkSession.sparkContext.broadcast(_count_shingles(docs, n))

    copies = materialize(described.select("id", "k1", "k2", "size").join(firsts.select("k1", "k2", "size", F.col("id").alias("first")), ["k1", "k2", "size"])
                         .where("id <> first").select("id").distinct(), "join-copies")
    singles = docs.join(broadcast_if_small(copies, MAX_BROADCAST_IDS), "id", "left_anti")
    prefixes = materialize(_prefixes(singles, n, percent, table), "join-prefixes")
    leaders = prefixes.groupBy("shingle").agg(
        F.min(F.struct("place", "size", "id")).alias("leader"), F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    leaders = materialize(leaders.select("shingle", "leader", "n"), "join-leaders")
    members = materialize(prefixes.join(leaders, "shingle"), "join-members")

    signed = firsts.select("id", "size", *SIGNATURE)

    def filtered(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(signed.alias("a"), F.col("x") == F.col("a.id")).join(signed.alias("b"), F.col("y") == F.col("b.id"))
                .where(_may_match(percent, positions=False)))
        return both.select(F.col("x").alias("a"), F.col("y").alias("b"))

    to_leader = members.select(F.col("leader").alias("a"), F.struct("id", "size", "place").alias("b")).where("a.id <> b.id")
    to_leader = to_leader.where(_may_match(percent, positions=True)).select(
        F.least("a.id", "b.id").alias("x"), F.greatest("a.id", "b.id").alias("y")).distinct()
    first_links = _verified(materialize(filtered(to_leader), "join-leader-pairs"), docs, n, percent)
    classes = connected_components(first_links)

    # Shingles of only two documents are done: one of the two was the leader.
    placed = (members.where("n > 2").join(classes, F.col("id") == F.col("node"), "left")
              .select("shingle", "id", "size", "place", F.col("leader.id").alias("leader"), F.coalesce("component", "id").alias("component")))
    heads = classes.select(F.col("node").alias("leader"), F.col("component").alias("head"))
    placed = placed.join(heads, "leader", "left").withColumn("head", F.coalesce("head", "leader")).join(signed.drop("size"), "id")
    placed = materialize(placed.withColumn("earlier", F.collect_list("shingle").over(
        Window.partitionBy("id").orderBy("place").rowsBetween(-EARLIER, -1))), "join-placed")
    outside = placed.where("component <> head and id <> leader").alias("a")
    rest = (outside.join(placed.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                         & (F.col("b.id") != F.col("a.leader")) & _may_match(percent, positions=True) & _may_match(percent, positions=False)
                         & ~F.arrays_overlap("a.earlier", "b.earlier"))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
    more_links = _verified(materialize(rest, "join-rest-pairs"), docs, n, percent)
    # Further links join whole classes, so only the classes' names are linked.
    ends = more_links
    for end in ("a", "b"):
        known = classes.select(F.col("node").alias(end), F.col("component").alias("known"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    merged = connected_components(ends).select(F.col("node").alias("named"), F.col("component").alias("merged"))
    classes = (firsts.select("id").join(classes, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("named"))
               .join(merged, "named", "left").select(F.col("id").alias("node"), F.coalesce("merged", "named").alias("component")))

    named = firsts.join(classes, F.col("id") == F.col("node"), "left").select(
        "k1", "k2", F.col("size").alias("set_size"), F.coalesce("component", "id").alias("component"))
    return (described.select("id", "size", "k1", "k2").alias("d")
            .join(named.alias("n"), (F.col("d.k1") == F.col("n.k1")) & (F.col("d.k2") == F.col("n.k2")) & (F.col("size") == F.col("set_size")), "left")
            .select("id", "size", F.coalesce("component", "id").alias("component"))
            .unionByName(nameless.select("id", "size", F.lit(None).cast("long").alias("component"))))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, on 4-word shingles at 85% similarity."""
    found = similar_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def keep_one_per_class(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows that share an id stay or go together; rows without an id stay."""
    others = similar_classes(docs, id_col=id_col, **options).where("id <> component").select(F.col("id").alias(id_col)).distinct()
    others = materialize(others, "join-others")
    return docs.join(broadcast_if_small(others, MAX_BROADCAST_IDS), id_col, "left_anti").select(docs.columns)
