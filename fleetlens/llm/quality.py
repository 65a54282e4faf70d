"""Quality rules: plain text rules and the perplexity bands of an n-gram language model.

The model predicts each byte of a text from the four before it. Spark counts the n-grams of
all documents and smooths them by modified Kneser-Ney: seen n-grams give up a discount that
depends on their count, and what they give up goes to the next shorter n-gram, which counts
by how many different bytes it follows. Every n-gram that is scored was also counted, so its
smoothed probability is worked out once, by joins between the orders. An n-gram fits into
one number, so keys are exact and their neighbours are found by shifting bits.

The finished model lies in files of sorted keys and values. A task looks up a block of texts
file by file, so it needs no more memory for a large model than for a small one.

A document's perplexity per word is compared with the ranges that are dense in its language. Each
sizeable kind of text has a range of its own, and so does not widen the others'. Text well
above every range is noise; text far below all of them says the same few things over and over.

A null text has no words and fails the word-count rule. A null language is a language of
its own. Repeated rows are scored each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb
from fleetlens.session import BATCH_BYTES, broadcast_if_small, materialize, small_batches, work_folder

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

ORDER = 5
# Bits of one byte in an n-gram's key: its value plus one, 0 before the start of a text.
KEY_BITS = 9

# A stretch of DENSE_BINS histogram bins (in nats a word) is dense if it holds this share of a language's documents.
BIN_WIDTH, DENSE_BINS, DENSE_SHARE = 0.1, 4, 0.04
# Distance from the ranges at which a text of one word is rejected; it shrinks with the square
# root of their number, as the noise of a mean does. Repetition has to stand out by more.
SHORT_TEXT_WIDTH, LOW_WIDTH = 6.0, 0.5

MAX_BROADCAST_IDS = 1_000_000
MODEL_FILE_GRAMS = 1_000_000
# Model files that a task keeps in memory; it reads the others again for each block.
KEPT_FILES = 8
# Bytes of text at a time. Each block asks every model file, so a batch makes two blocks, not many.
BLOCK_TEXT = BATCH_BYTES * 5 // 8

_SYMBOL_MARKS = tb.byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))


def gram_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, none reaching back beyond its text."""
    codes = data.astype(np.int64)
    codes += 1
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << (KEY_BITS * back)
    # The first bytes of a text have fewer before them.
    for place in range(ORDER - 1):
        at = bounds[:-1][np.diff(bounds) > place] + place
        keys[at] &= (1 << KEY_BITS * (place + 1)) - 1
    return keys


def repeated_words(words: tb.Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its row holds twice or more."""
    hashes, first = tb.window_hashes(words, size)
    return tb.covered(first[repeats(hashes, words.rows[first])[0]], size, len(words.starts))


def repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in their row, and which have an earlier equal one."""
    keys = hashes ^ tb.mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_equal, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_equal[order[1:][same]] = True
    any_equal[order[:-1][same]] = True
    earlier[order[1:][same]] = True
    return any_equal, earlier


def text_rules(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts behind the plain rules, for each row of a block."""
    words = tb.words_of(data, bounds)
    inside = tb.SPACED[data]
    starts, ends = tb.find_words(data, bounds, tb.LINES)
    letters = np.concatenate([[0], np.cumsum(inside)])
    full = letters[ends] > letters[starts]
    starts, ends = starts[full], ends[full]
    line_bounds = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(line_bounds))
    _, earlier = repeats(tb.span_hashes(data, starts, ends), rows)
    return {"n_words": words.counts,
            "word_chars": tb.row_sums(inside & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": tb.row_sums(_SYMBOL_MARKS[data], bounds),
            "n_dup_lines": tb.row_sums(earlier, line_bounds),
            "n_repeat_words": tb.row_sums(repeated_words(words), words.bounds)}


RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_grams(docs: DataFrame, text_col: str) -> DataFrame:
    """``gram, n`` over all texts, added up in each task before they travel."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in tb.text_blocks(batch.column(0), BLOCK_TEXT):
                keys = np.sort(gram_keys(data, bounds))
                first = np.flatnonzero(np.diff(keys, prepend=-1))
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.diff(first, append=len(keys)))], names=["gram", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What n-grams seen once, twice and more often give up, from how many there are of each count."""
    seen = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    once = n1 / (n1 + 2 * n2) if n1 else 0.0
    plain = [k - (k + 1) * once * after / n if n else 0.0 for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    # In a small or odd corpus the estimates can leave their range.
    return [min(max(d, 0.1 * k), 0.9 * k) for k, d in enumerate(plain, 1)]


def smoothed(counts: DataFrame) -> DataFrame:
    """``gram, p``: the modified Kneser-Ney probability of each n-gram's last byte after the others.

    No group is larger than the number of bytes there are."""
    orders = [materialize(counts, "gram-counts")]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << KEY_BITS * length) - 1)
        orders.append(materialize(orders[-1].groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts"))
    lower = None
    for length, grams in enumerate(reversed(orders), 1):
        once, twice, more = discounts(grams)
        given = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        context = Window.partitionBy(F.shiftright("gram", KEY_BITS))
        parts = grams.select("gram", ((F.col("n") - given) / F.sum("n").over(context)).alias("own"), (F.sum(given).over(context) / F.sum("n").over(context)).alias("left"))
        if lower is None:
            lower = parts.select("gram", (F.col("own") + F.col("left") / 256).alias("p"))
        else:
            shorter = F.col("gram").bitwiseAND((1 << KEY_BITS * (length - 1)) - 1)
            below = lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below"))
            lower = parts.withColumn("shorter", shorter).join(below, "shorter").select("gram", (F.col("own") + F.col("left") * F.col("below")).alias("p"))
    return lower


def write_model(docs: DataFrame, text_col: str = "text") -> str:
    """Fit the model to all texts; returns the folder of its files, each a sorted range of keys."""
    model = materialize(smoothed(count_grams(docs, text_col)), "gram-probabilities")
    folder = work_folder(docs.sparkSession, "language-model")
    files = 1 + model.count() // MODEL_FILE_GRAMS
    model.select("gram", (-F.log("p")).cast("float").alias("surprise")).repartitionByRange(files, "gram").sortWithinPartitions("gram").write.parquet(folder)
    return folder


class ModelFiles:
    """The model's files as one task reads them; their memory is free when the task ends."""

    def __init__(self, folder: str):
        self.fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.paths = sorted(f.path for f in self.fs.get_file_info(pyarrow.fs.FileSelector(root)) if f.base_name.startswith("part-"))
        self.kept: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, path: str) -> tuple[np.ndarray, np.ndarray]:
        if path in self.kept:
            return self.kept[path]
        table = pq.read_table(path, filesystem=self.fs)
        found = table.column("gram").to_numpy(), table.column("surprise").to_numpy()
        if len(self.kept) < KEPT_FILES:
            self.kept[path] = found
        return found

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Each n-gram's surprise in nats. A file is asked only for the different keys in its range."""
        order = np.argsort(keys)
        ordered = keys[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        different = ordered[first]
        del ordered
        values = np.zeros(len(different))
        for path in self.paths:
            grams, surprise = self.read(path)
            if len(grams):
                low, high = np.searchsorted(different, grams[0]), np.searchsorted(different, grams[-1], side="right")
                at = np.searchsorted(grams, different[low:high])
                values[low:high] += np.where(grams[at] == different[low:high], surprise[at], 0)
        found = np.empty(len(keys))
        found[order] = np.repeat(values, np.diff(first, append=len(keys)))
        return found


@small_batches
def score_texts(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with rule counts and ``surprise``: the negative log probability of the
    text in nats, divided by its words (the logarithm of the perplexity per word)."""
    folder = write_model(docs, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ModelFiles(folder)
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(len(keep)), BLOCK_TEXT):
                rules = text_rules(data, bounds)
                sums = np.concatenate([[0], np.cumsum(model.look_up(gram_keys(data, bounds)))])
                surprise = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(rules["n_words"], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(first, end - first) for k in range(len(keep))]
                    + [pa.array(rules[c], pa.int64()) for c in RULE_COLUMNS] + [pa.array(surprise)], names=[*keep, *RULE_COLUMNS, "surprise"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
                       + [f"{c} long" for c in RULE_COLUMNS] + ["surprise double"])
    return materialize(docs.select(*keep, F.col(text_col).cast("string").alias("__text")).mapInArrow(score, schema), "quality-scores")


def dense_ranges(counts: np.ndarray) -> list[tuple[int, int]]:
    """First and last bin of each stretch of bins that lie in a dense window."""
    sums = np.concatenate([[0], np.cumsum(np.pad(counts, DENSE_BINS - 1))])
    windows = np.flatnonzero(sums[DENSE_BINS:] - sums[:-DENSE_BINS] >= DENSE_SHARE * sums[-1])
    inside = np.pad(tb.covered(windows, DENSE_BINS, len(sums) - 1)[DENSE_BINS - 1:len(sums) - DENSE_BINS].astype(np.int8), 1)
    return list(zip(np.flatnonzero(np.diff(inside) == 1).tolist(), (np.flatnonzero(np.diff(inside) == -1) - 1).tolist()))


def perplexity_bands(scored: DataFrame, lang_col: str) -> DataFrame:
    """``(band_lang, ranges)``: where the documents of each language are dense."""
    bins = scored.groupBy(F.col(lang_col).alias("band_lang"), F.floor(F.col("surprise") / BIN_WIDTH).alias("bin")).count()

    def ranges(table: pa.Table) -> pa.Table:
        at = table.column("bin").to_numpy()
        found = dense_ranges(np.bincount(at - at.min(), weights=table.column("count").to_numpy()))
        lows = [float(at.min() + a) * BIN_WIDTH for a, _ in found]
        highs = [float(at.min() + b + 1) * BIN_WIDTH for _, b in found]
        return pa.table({"band_lang": table.column("band_lang")[:1], "lows": pa.array([lows], pa.list_(pa.float64())),
                         "highs": pa.array([highs], pa.list_(pa.float64()))})

    kind = scored.schema[lang_col].dataType.simpleString()
    return bins.groupBy("band_lang").applyInArrow(ranges, f"band_lang {kind}, lows array<double>, highs array<double>")


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per document: rule counts, ``base_failed``, ``perplexity`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = score_texts(docs, [id_col, lang_col], text_col).withColumn("base_failed", failed)
    bands = materialize(perplexity_bands(scored.where(~F.col("base_failed")), lang_col), "quality-bands")
    slack = F.lit(SHORT_TEXT_WIDTH) / F.sqrt(F.greatest("n_words", F.lit(1)))
    usual = F.exists(F.arrays_zip("lows", "highs"), lambda r: F.col("surprise").between(r["lows"] - LOW_WIDTH - slack, r["highs"] + slack))
    return (scored.join(broadcast_if_small(bands, MAX_BROADCAST_IDS), F.col(lang_col).eqNullSafe(F.col("band_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & ((F.coalesce(F.size("lows"), F.lit(0)) <= 0) | usual))
            .select(id_col, *RULE_COLUMNS, "base_failed", "kept", F.exp("surprise").alias("perplexity"), lang_col))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_good(docs: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The documents that pass the rules and the perplexity band.

    Rows that share an id stay or go together; rows without an id stay."""
    rejected = judge_quality(docs, id_col=id_col).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(broadcast_if_small(rejected, MAX_BROADCAST_IDS), id_col, "left_anti").select(docs.columns)
