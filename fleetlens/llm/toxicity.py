"""Toxicity: significant passages of toxic words, found by maximum-scoring segments.

Learning. In a bounded sample of labelled documents, each word's log-odds between toxic
and clean documents are estimated with a Dirichlet prior shaped like all documents
together, so rare words stay near zero. Words with large log-odds, whose
shares differ by more than chance allows, form the model; every other word counts slightly against toxicity.

Scoring. Over a text's word scores, a linear scan (Ruzzo and Tompa) finds every maximal
scoring segment: passages that can neither be extended nor cut to score more. By extreme-
value statistics a clean text of ``n`` words holds about ``K n exp(-lambda S)`` segments that
score ``S`` or more. The best segments' expected number turns into the document's score:
0.5 where it equals the level of significance, higher where chance explains it less.

Only words are looked at. A null or empty text scores low. Labels other than 0 and 1, and
labels without a document, teach nothing; without any toxic example all scores are low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb

# At most so many labelled documents teach the model, chosen by a hash of their ids.
MAX_LABELLED = 100_000
PRIOR_WEIGHT = 50.0
LEAST_DOCUMENTS = 5
STANDS_OUT = 4.0
# Least log-odds of a word in the model: twelve times as likely on one side. Differences in
# language or topic between the two sides stay below it.
LEAST_LOG_ODDS = 2.5
# What every word outside the model scores.
DRIFT = -0.02
SIGNIFICANT = 0.004


@dataclass
class ToxicityModel:
    """Sorted word hashes with their scores, and the constants of chance segments."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    factor: float = 1.0


def word_scores(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words whose log-odds stand out, from ``(text, toxic)`` rows; hashes sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            for first, end, data, bounds in tb.text_blocks(batch.column(0)):
                words = tb.words_of(data, bounds, tb.ALPHANUMERIC, fold_case=True)
                order = np.lexsort((words.hashes, words.rows))
                h, r = words.hashes[order], words.rows[order]
                once = np.ones(len(h), bool)
                once[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                found, which = np.unique(h[once], return_inverse=True)
                bad = np.bincount(which, weights=toxic[first + r[once]], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(which, minlength=len(found)) - bad)],
                                                 names=["word", "bad", "good"])

    counted = (texts.mapInArrow(count, "word long, bad long, good long").groupBy("word")
               .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS))
    totals = texts.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_bad, n = totals[0] or 0, totals[1] or 0
    if not n_bad or n_bad == n:
        return np.zeros(0, np.uint64), np.zeros(0)
    prior = F.lit(PRIOR_WEIGHT / n) * (F.col("bad") + F.col("good"))
    odds = [F.log((F.col(c) + prior) / (F.lit(total + PRIOR_WEIGHT) - F.col(c) - prior + 1e-9)) for c, total in (("bad", n_bad), ("good", n - n_bad))]
    chosen = (counted.withColumn("score", odds[0] - odds[1]).where(F.abs("score") >= LEAST_LOG_ODDS)
              .where(F.abs(F.col("bad") / n_bad - F.col("good") / (n - n_bad))
                     > STANDS_OUT * F.sqrt((F.col("bad") + F.col("good")) / n * (1 / n_bad + 1 / (n - n_bad))))
              .select("word", "score").toArrow())
    words = chosen.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], chosen.column("score").to_numpy()[order]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, end, score)`` in linear time."""
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last one with a smaller sum before
    total = 0.0
    for k, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        first, left = k, before
        while kept:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= left:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                break
            first, left = kept[j][0], kept[j][2]
            del kept[j:]
        j = len(kept) - 1
        while j >= 0 and kept[j][2] >= left:
            j = kept[j][4]
        kept.append((first, k + 1, left, total, j))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def text_segments(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray) -> tuple[tb.Words, list[list[tuple[int, int, float]]]]:
    """Maximal segments of every row, as word ranges within the block.

    Words outside the model all score the drift, so runs of them count as one step."""
    words = tb.words_of(data, bounds, tb.ALPHANUMERIC, fold_case=True)
    out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(bounds) - 1)]
    if not len(model.words):
        return words, out
    at = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
    known = np.flatnonzero(model.words[at] == words.hashes)
    scores = model.scores[at[known]]
    split = np.searchsorted(known, words.bounds)
    positive = tb.row_sums(scores > 0, split)
    for row in np.flatnonzero(positive).tolist():
        where, own = known[split[row]:split[row + 1]], scores[split[row]:split[row + 1]]
        steps = np.empty(2 * len(where))
        steps[1::2] = own
        steps[0::2] = DRIFT * (np.diff(where, prepend=where[0]) - 1).clip(0)
        out[row] = [(int(where[a // 2]), int(where[(b - 1) // 2]) + 1, s) for a, b, s in maximal_segments(steps.tolist())]
    return words, out


def segment_surprise(model: ToxicityModel, n_words: int, segments: list[tuple[int, int, float]]) -> float:
    """Expected number of chance passages as good as the best one, the others counted in.

    Each further significant passage multiplies the odds against chance."""
    expected = [model.factor * max(n_words, 1) * np.exp(-model.rate * s) for _, _, s in segments]
    return float(np.prod([e for e in expected if e < 1], initial=1.0)) if expected else 1.0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_LABELLED))
    texts = docs.join(F.broadcast(sample), "doc_id").select(F.col("text").cast("string"), "toxic")  # MAX_LABELLED rows at most
    words, scores = word_scores(texts)
    model = ToxicityModel(words, scores)
    if not (scores > 0).any():
        return model

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in tb.text_blocks(batch.column(0)):
                found, segments = text_segments(model, data, bounds)
                best = [max((s for _, _, s in row), default=0.0) for row in segments]
                yield pa.RecordBatch.from_arrays([pa.array(found.counts, pa.int64()), pa.array(best, pa.float64())], names=["n", "best"])

    # In clean texts, K n exp(-lambda S) of the best segment is exponential with mean 1.
    best = texts.where("toxic = 0").select("text").mapInArrow(clean, "n long, best double").where("n > 0")
    spread = best.where("best > 0").agg(F.avg("best"), F.count(F.lit(1))).first()
    if spread[1]:
        model.rate = float(np.clip(1 / spread[0], 0.5, 2.0))
    mean = best.agg(F.avg(F.col("n") * F.exp(-F.lit(model.rate) * F.col("best")))).first()[0]
    model.factor = 1 / mean if mean else 1.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the significant ``passages`` (word range and segment score)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for first, end, data, bounds in tb.text_blocks(batch.column(1)):
                words, segments = text_segments(shared.value, data, bounds)
                counts, starts = words.counts.tolist(), words.bounds.tolist()
                chance = [segment_surprise(shared.value, n, s) for n, s in zip(counts, segments)]
                good = [[{"first_word": a - w, "end_word": b - w, "score": s} for a, b, s in row
                         if shared.value.factor * n * np.exp(-shared.value.rate * s) < SIGNIFICANT] for row, n, w in zip(segments, counts, starts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first),
                                                  pa.array([SIGNIFICANT / (SIGNIFICANT + c) for c in chance]), pa.array(good, passage)],
                                                 names=["doc_id", "score", "passages"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages array<struct<first_word:long,end_word:long,score:double>>")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by id, never teaches the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
