"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere else, in
the same document or another. To find these strings, suffixes are sorted into ever finer
buckets, as in suffix-array construction by bucket-pointer refinement:

* First, suffixes are bucketed by a gram of ``GRAM`` bytes. Not every suffix is: each window
  of ``LENGTH`` bytes picks the gram in it with the smallest hash. Equal windows pick the same
  gram at the same offset, so the picked places (one in about 85 bytes) stand for all windows.
* A bucket with one member is settled: its windows occur once. A bucket whose members also
  agree on everything around the gram is settled too: its windows repeat.
* Members of other buckets are refined. A place's bucket and the bucket of the place ``step``
  bytes later together name its finer bucket, and these names are used again in the next step:
  32 bytes become 64, 128 and ``CORE``. Windows are dealt into cells of neighbouring offsets and
  grouped by the bucket of the ``CORE`` bytes they share; those still mixed are grouped one by
  one, by the buckets of their own start and of the place 8 bytes later.
  Of members that are alike, which therefore repeat, only one goes on.

A bucket is named by a 64-bit hash of the two names it comes from, so equal strings have equal
names everywhere: a later place's bucket is known wherever its text is, a name is a shuffle key,
and partial counts combine before the shuffle. No task holds a whole bucket. A second hash, of
all the text that a member covers, tells members apart.

Null and short texts have no windows and stay whole. Ids name documents: rows that share one
should hold the same text. Rows without an id are compared with nothing and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb
from fleetlens.session import broadcast_if_small, materialize

LENGTH = 200
GRAM = 32
# How much later the second bucket lies in each refinement, and the length reached by them.
STEPS = (32, 64, 64)
CORE = GRAM + sum(STEPS)
# Offsets per cell in each round of grouping: windows of a cell share GRAM, CORE and LENGTH bytes.
CELLS = (LENGTH - GRAM + 1, LENGTH - CORE + 1, 1)
SLICE = 1 << 20
MAX_BROADCAST_IDS = 1_000_000
MEMBERS = "bucket long, inner long, doc long, place long, near int, far int"
_U = np.uint64


class Spans:
    """Hashes of arbitrary spans of one piece of text."""

    def __init__(self, data: np.ndarray) -> None:
        self.powers, self.inverses = tb._power_tables(len(data) + 1)
        terms = tb._CODES[data]
        terms *= self.powers[:len(data)]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return tb.mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def grams(self) -> np.ndarray:
        """Hash of the ``GRAM`` bytes from each place on."""
        h = self.sums[GRAM:] - self.sums[:-GRAM]
        h *= self.inverses[:len(h)]
        h *= _U(0xD6E8FEB86659FD93)
        h ^= h >> _U(32)
        h *= _U(0xD6E8FEB86659FD93)
        return h


def finer(own: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets that members of bucket ``own`` followed by bucket ``later`` form."""
    name = own * _U(0x9FB21C651E98DF25)
    name ^= name >> _U(29)
    name += later
    name *= _U(0xD6E8FEB86659FD93)
    name ^= name >> _U(32)
    return name


def core_buckets(spans: Spans) -> np.ndarray:
    """Bucket of the ``CORE`` bytes from each place on, refined from gram buckets."""
    buckets = spans.grams
    for step in STEPS:
        buckets = finer(buckets[:-step], buckets[step:])
    return buckets


def picked_grams(spans: Spans, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that pick the same gram: its place, the first and the last window.

    ``ends`` gives each position's end of row; windows do not cross it."""
    n = len(ends) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    low = spans.grams & ~_U((1 << 22) - 1)
    low |= np.arange(len(low), dtype=np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    picked = (low[:n] & _U((1 << 22) - 1)).astype(np.int64)
    picked[np.arange(LENGTH, n + LENGTH) > ends[:n]] = -1
    cut = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
    last = np.r_[cut[1:], n] - 1
    own = picked[cut] >= 0
    return picked[cut][own], cut[own], last[own]


def members(spans: Spans, places: np.ndarray, near: np.ndarray, far: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and inner name of runs of windows that start ``near`` to ``far`` bytes before
    their gram and share a cell. The bucket is that of the string common to all windows of the
    whole cell; the inner name is a hash of all the text that the run's own windows cover."""
    first = near // cell
    common = places - first * cell
    if cell == CELLS[0]:
        bucket = spans.grams[common]
    else:
        core = core_buckets(spans)
        bucket = core[common] if cell == CELLS[1] else finer(core[common], core[common + LENGTH - CORE])
    bucket = bucket ^ tb.mix(first.astype(np.uint64) + _U(cell << 10))
    inner = spans.hashes(places - far, places - near + LENGTH) * _U(3) ^ tb.mix((near * 256 + far).astype(np.uint64))
    return bucket.view(np.int64), tb.mix(inner).view(np.int64)


def _rows(bucket, inner, doc: pa.Array, place, near, far) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(inner), doc, pa.array(place, pa.int64()), pa.array(near, pa.int32()),
                                       pa.array(far, pa.int32())], names=["bucket", "inner", "doc", "place", "near", "far"])


def first_members(docs: DataFrame) -> DataFrame:
    """All windows of ``docs`` (doc, text) as members of gram buckets."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in tb.text_blocks(batch.column(1), SLICE):
                for at in range(0, len(data), SLICE):
                    piece = data[at:at + SLICE + LENGTH - 1]
                    edges = np.clip(bounds - at, 0, len(piece))
                    spans = Spans(piece)
                    places, low, high = picked_grams(spans, np.repeat(edges[1:], np.diff(edges)))
                    near, far = places - high, places - low
                    row = np.searchsorted(bounds, places + at, side="right") - 1
                    yield _rows(*members(spans, places, near, far, CELLS[0]), batch.column(0).take(pa.array(first + row)),
                                places + at - bounds[row], near, far)

    return docs.mapInArrow(cut, MEMBERS)


def finer_members(docs: DataFrame, unsettled: DataFrame, cell: int) -> DataFrame:
    """Deal the windows of ``unsettled`` members into cells of ``cell`` offsets."""
    lists = materialize(unsettled.groupBy("doc").agg(F.collect_list(F.struct("place", "near", "far")).alias("runs")), "repeats-unsettled")
    texts = docs.join(broadcast_if_small(lists.select("doc"), MAX_BROADCAST_IDS), "doc", "left_semi").join(lists, "doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            for first, end, data, bounds in tb.text_blocks(batch.column(1)):
                some = runs.slice(first, end - first)
                row = np.repeat(np.arange(end - first), pc_lengths(some))
                place, near, far = (np.asarray(c).astype(np.int64) for c in some.flatten().flatten())
                low = near // cell
                n = far // cell - low + 1
                which = np.repeat(np.arange(len(n)), n)
                number = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                a, b = np.maximum(near[which], number * cell), np.minimum(far[which], number * cell + cell - 1)
                row, place = row[which], place[which]
                yield _rows(*members(Spans(data), place + bounds[row], a, b, cell), batch.column(0).take(pa.array(first + row)), place, a, b)

    return texts.select("doc", "text", "runs").mapInArrow(cut, MEMBERS)


def pc_lengths(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.value_lengths())


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows that occur elsewhere, as ``(doc, start, end)`` of the bytes covered."""
    found, rows = [], first_members(docs)
    for cell in (*CELLS[1:], None):
        rows = materialize(rows, "repeats-members")
        key = ["bucket"] if cell else ["bucket", "inner"]
        buckets = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("inner").alias("low"), F.max("inner").alias("high")).where("n > 1")
        # As a table of its own, so that the join can split the members of a very large bucket over tasks.
        buckets = materialize(buckets.select(*key, (F.col("low") == F.col("high")).alias("alike")), "repeats-buckets")
        shared = materialize(rows.join(buckets, key), "repeats-shared")
        found.append(shared.where("alike"))
        if cell:
            # Members alike within a mixed bucket repeat as well; one of each kind goes on, to meet the others' windows.
            mixed = shared.where("not alike")
            kinds = materialize(mixed.groupBy("bucket", "inner").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place", "near", "far")).alias("one")),
                                "repeats-kinds")
            found.append(mixed.join(kinds.where("n > 1").select("bucket", "inner"), ["bucket", "inner"]))
            rows = finer_members(docs, kinds.select("one.*"), cell)
    covers = [f.select("doc", (F.col("place") - F.col("far")).alias("start"), (F.col("place") - F.col("near") + LENGTH).alias("end")) for f in found]
    return reduce(DataFrame.union, covers)


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``spans`` (byte ranges removed) and ``kept``
    (the remaining bytes, which may cut through a character)."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lists = materialize(repeated_windows(docs.where("doc is not null")).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("runs")), "repeats-found")
    ids = materialize(lists.select("doc"), "repeats-documents")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(1)):
                runs = batch.column(2).slice(first, end - first)
                row = np.repeat(np.arange(end - first), pc_lengths(runs))
                a, b = (np.asarray(c) + bounds[row] for c in runs.flatten().flatten())
                gone = tb.covered(a, b - a, len(data))
                edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
                inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
                both = inner[gone[inner] & gone[inner - 1]]  # neighbours removed up to a border
                opens, closes = (np.sort(np.concatenate([np.flatnonzero(edge == s), np.unique(both)])) for s in (1, -1))
                owner = np.searchsorted(bounds, opens, side="right") - 1
                spans: list[list[dict]] = [[] for _ in range(end - first)]
                for r, x, y in zip(owner.tolist(), (opens - bounds[owner]).tolist(), (closes - bounds[owner]).tolist()):
                    spans[r].append({"start": x, "end": y})
                kept = data[~gone]
                at = np.concatenate([[0], np.cumsum(~gone)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(bounds)), pa.array(spans, span),
                     pa.array([kept[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    schema = "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    touched = docs.join(broadcast_if_small(ids, MAX_BROADCAST_IDS), "doc", "left_semi").join(lists, "doc")
    whole = docs.join(broadcast_if_small(ids, MAX_BROADCAST_IDS), "doc", "left_anti")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (touched.select("doc", "text", "runs").mapInArrow(remove, schema)
            .union(whole.select("doc", F.octet_length("text").cast("long"), none, F.col("text").cast("binary"))))


def repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses with its repeated passages, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
