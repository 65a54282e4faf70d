"""Benchmark decontamination: find and remove test passages in training text.

Benchmark items are cut into windows of ten normalised words; an item with fewer
words is one window of its own length. The windows' hashes form a sorted set that
every task receives. Its size follows the benchmark alone, never the corpus, and
is checked before it is sent. Tasks slide windows over whole training texts, look
them up, and compare the words of each hit, so a hash collision removes nothing.

Words are runs of letters and digits with A-Z folded; all characters beyond ASCII
count as letters. Null or word-free texts and items match nothing. Repeated items
and repeated documents are judged each on their own. Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb

WINDOW = 10
# Their windows take about four times as much memory in every worker.
MAX_ITEM_BYTES = 128 << 20


@dataclass
class SizedWindows:
    """Distinct windows of one length: sorted hashes, where each one's words stand in the
    normalised text, and its range in ``items``, the rows of the items that hold it."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


class BenchmarkWindows:
    """Windows of all items, held in a few flat arrays over one copy of the normalised text."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        self.ids = [i for i, _ in items]
        texts, found, length = [], defaultdict(list), 0
        for first, _, data, bounds in tb.text_blocks(pa.array([t for _, t in items], pa.string())):
            words = tb.words_of(data, bounds, tb.ALPHANUMERIC, fold_case=True)
            text, at = normalised(data, words)
            for size in {min(window, int(c)) for c in words.counts} - {0}:
                hashes, starts = tb.window_hashes(words, size)
                rows = words.rows[starts]
                whole = (words.counts[rows] == size) | (size == window)
                hashes, starts, rows = hashes[whole], starts[whole], rows[whole]
                found[size].append((hashes, at[starts] + length, at[starts + size] - 1 + length, (rows + first).astype(np.int32)))
            texts.append(text)
            length += len(text)
        self.text = np.concatenate(texts).tobytes() if texts else b""
        self.sizes = {size: self._distinct(*(np.concatenate(c) for c in zip(*parts))) for size, parts in found.items()}

    @staticmethod
    def _distinct(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: np.ndarray) -> SizedWindows:
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        own = new | (np.diff(items, prepend=-1) != 0)
        keep = order[new]
        return SizedWindows(hashes[new], starts[keep], ends[keep], np.append(np.cumsum(own)[new] - 1, own.sum()), items[own])

    def hits(self, data: np.ndarray, words: tb.Words) -> Iterator[tuple[int, int, set[str]]]:
        """Verified occurrences as ``(first word, length, items)``."""
        for size, known in self.sizes.items():
            hashes, starts = tb.window_hashes(words, size)
            if not len(known.hashes):
                continue
            at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            for k in np.flatnonzero(known.hashes[at] == hashes).tolist():
                entry = at[k]
                if passage(data, words, int(starts[k]), size) == self.text[known.starts[entry]:known.ends[entry]]:
                    yield int(starts[k]), size, {self.ids[i] for i in known.items[known.bounds[entry]:known.bounds[entry + 1]].tolist()}


def normalised(data: np.ndarray, words: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """The folded words, each followed by a space, and where each one starts (and the end)."""
    lengths = words.ends - words.starts + 1
    at = np.concatenate([[0], np.cumsum(lengths)])
    text = np.append(tb.LOWER[data], np.uint8(0x20))[np.arange(at[-1]) + np.repeat(words.starts - at[:-1], lengths)]
    text[at[1:] - 1] = 0x20
    return text, at


def passage(data: np.ndarray, words: tb.Words, first: int, size: int) -> bytes:
    """The normalised words ``first .. first + size`` joined by single spaces."""
    return b" ".join(tb.LOWER[data[words.starts[k]:words.ends[k]]].tobytes() for k in range(first, first + size))


def load_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> BenchmarkWindows:
    """Read the benchmark and cut it into windows, after checking that it is small."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"benchmark texts hold {size} bytes; split them and decontaminate once for each part")
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).collect()
    return BenchmarkWindows([(r[0] if r[0] is not None else "", r[1]) for r in rows], window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``items`` (sorted ids of the items found) and ``spans`` (character-exact byte
    ranges of the hit passages, to cut them out)."""
    known = docs.sparkSession.sparkContext.broadcast(load_windows(benchmark, item_id_col, item_text_col, window))
    id_type = docs.schema[id_col].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(1)):
                words = tb.words_of(data, bounds, tb.ALPHANUMERIC, fold_case=True)
                n = len(words.starts)
                items: list[set[str]] = [set() for _ in range(end - first)]
                spans: list[list[dict]] = [[] for _ in range(end - first)]
                hit = np.zeros(n, dtype=bool)
                for start, size, ids in known.value.hits(data, words):
                    hit[start:start + size] = True
                    items[int(np.searchsorted(words.bounds, start, side="right")) - 1] |= ids
                marked = np.flatnonzero(hit)
                if len(marked):
                    rows = np.searchsorted(words.bounds, marked, side="right") - 1
                    cut = np.flatnonzero((np.diff(marked) > 1) | (np.diff(rows) > 0)) + 1
                    for run, row in zip(np.split(marked, cut), rows[np.r_[0, cut]].tolist()):
                        spans[row].append({"start": int(words.starts[run[0]] - bounds[row]),
                                           "end": int(words.ends[run[-1]] - bounds[row])})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(words.counts, pa.int64()),
                     pa.array(tb.row_sums(hit, words.bounds), pa.int64()),
                     pa.array([sorted(s) for s in items], pa.list_(pa.string())),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=[id_col, "n_words", "n_hit", "items", "spans"])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(scan, schema)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each training document repeats benchmark items, and which ones."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def keep_clean(docs: DataFrame, benchmark: DataFrame, *, max_share: float = 0.0, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents of which at most ``max_share`` of the words are benchmark text.

    Tasks filter the rows they scan, so nothing is shuffled or joined."""
    known = docs.sparkSession.sparkContext.broadcast(load_windows(benchmark, item_id_col, item_text_col, window))
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            for first, end, data, bounds in tb.text_blocks(batch.column(at)):
                words = tb.words_of(data, bounds, tb.ALPHANUMERIC, fold_case=True)
                hit = np.zeros(len(words.starts), dtype=bool)
                for start, size, _ in known.value.hits(data, words):
                    hit[start:start + size] = True
                keep[first:end] = tb.row_sums(hit, words.bounds) <= max_share * words.counts
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
