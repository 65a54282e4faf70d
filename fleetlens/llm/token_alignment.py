"""Alignment of two tokenizers: which tokens cover the same bytes, and how often ids meet.

Both tokenizers (A: byte-level BPE, B: sentence pieces) cut a text before every space that
follows a visible character, so a text's tokens are those of its chunks in turn. Each
distinct chunk of a block of documents is encoded once. All tokens of the new chunks are
sorted by start; where a start reaches the largest end so far, both tokenizers have closed
a token and a group begins. Within a group every overlap of an A with a B token is a link.

How often two ids are linked is known only after all documents were read. So a block keeps
its documents as chunk numbers beside the id pairs of its chunks, and its pairs come back
with their totals: what travels grows with a block's distinct pairs, not with its tokens.

Token bytes count, not texts: a document for which the joined bytes of A or B differ from
a space and its text has no tokens, and neither has a null or empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How byte-level BPE splits a text before merging: endings, letters, digits, marks, white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_END = re.compile(r"(?<=\S) ")
SPACE = "▁"
BLOCK_CHARS = 6 << 20
# Chunks that are encoded at once.
CHUNKS_A_STEP = 20_000
B_IDS = 1 << 32

BLOCK = ("block string, doc_ids array<long>, doc_ends array<long>, chunks binary, digests array<binary>, "
         "chunk_counts binary, links binary, pairs array<long>, counts array<long>")


class Encoders:
    """Both tokenizers, with the bytes of every token id."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken
        with open(os.path.join(folder, RANKS), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.b_bytes = [self._piece_bytes(k) for k in range(self.b.get_piece_size())]
        self.b_space = self.b.piece_to_id(SPACE)

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(SPACE, " ").encode()

    def encode(self, chunks: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of every chunk, taken to follow a space."""
        return ([self.a.encode_ordinary(" " + c) for c in chunks],
                [ids or [self.b_space] for ids in self.b.encode(chunks, num_threads=1)])


_encoders: dict[str, Encoders] = {}


def align(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every A and every B token, and all overlapping pairs (as positions).

    The tokens of each side follow each other without overlap; both sides cover the same bytes."""
    n = len(a_starts)
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens) - 1
    first, last = np.searchsorted(a_ends, b_starts, "right"), np.searchsorted(a_starts, b_ends, "left")
    sizes = last - first
    b_linked = np.repeat(np.arange(len(b_starts)), sizes)
    a_linked = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return group[:n], group[n:], a_linked, b_linked


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def describe_chunks(encoders: Encoders, chunks: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """For each chunk ``(A tokens, B tokens, groups, links)``, its groups as text, and all id
    pairs with each chunk's range among them. The counts are -1 where token bytes aren't the chunk's."""
    a_ids, b_ids = encoders.encode(chunks)
    raw = [(" " + c).encode() for c in chunks]
    same = [b"".join(map(encoders.a_bytes.__getitem__, a)) == r == b"".join(map(encoders.b_bytes.__getitem__, b)) for a, b, r in zip(a_ids, b_ids, raw)]
    a_ids, b_ids = ([ids if ok else [] for ids, ok in zip(side, same)] for side in (a_ids, b_ids))
    a, b = (np.array([x for ids in side for x in ids], dtype=np.int64) for side in (a_ids, b_ids))
    a_sizes = np.array([len(encoders.a_bytes[x]) for x in a.tolist()], dtype=np.int64)
    b_sizes = np.array([len(encoders.b_bytes[x]) for x in b.tolist()], dtype=np.int64)
    a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_group, b_group, a_linked, b_linked = align(a_stops - a_sizes, a_stops, b_stops - b_sizes, b_stops)
    a_chunk = np.repeat(np.arange(len(chunks)), [len(ids) for ids in a_ids])
    n_groups = int(a_group[-1]) + 1 if len(a) else 0
    group_chunk = np.zeros(n_groups, np.int64)
    group_chunk[a_group] = a_chunk
    sides = []
    for ids, group in ((a, a_group), (b, b_group)):
        text, ends = list(map(str, ids.tolist())), _bounds(np.bincount(group, minlength=n_groups)).tolist()
        sides.append([",".join(text[s:e]) for s, e in zip(ends, ends[1:])])
    groups = [f"{x}|{y}" for x, y in zip(*sides)]
    counts = np.zeros((len(chunks), 4), np.int64)
    counts[:, 0], counts[:, 1] = [len(x) for x in a_ids], [len(x) for x in b_ids]
    counts[:, 2] = np.bincount(group_chunk, minlength=len(chunks))
    counts[:, 3] = np.bincount(a_chunk[a_linked], minlength=len(chunks))
    at = _bounds(counts[:, 2]).tolist()
    texts = [";".join(groups[s:e]) for s, e in zip(at, at[1:])]
    pairs = a[a_linked] * B_IDS + b[b_linked]
    link_ends = _bounds(counts[:, 3])  # overlaps come in the order of B tokens, so chunk by chunk
    counts[~np.array(same, dtype=bool)] = -1
    return counts, texts, pairs, link_ends


def _describe_all(encoders: Encoders, chunks: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """``describe_chunks`` in steps, so that only results are held for all chunks."""
    counts, texts, pairs, sizes = [np.zeros((0, 4), np.int64)], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(chunks), CHUNKS_A_STEP):
        own = describe_chunks(encoders, chunks[first:first + CHUNKS_A_STEP])
        counts.append(own[0])
        texts += own[1]
        pairs.append(own[2])
        sizes.append(np.diff(own[3]))
    return np.concatenate(counts), texts, np.concatenate(pairs), _bounds(np.concatenate(sizes))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 4-byte numbers, all first bytes before all second ones and so on."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _describe_block(encoders: Encoders, ids: list, texts: list) -> dict:
    """One row of ``BLOCK`` for the given documents."""
    known: dict[str, int] = {}
    parts = []
    for text in texts:
        chunks = [] if not text else CHUNK_END.split(text)
        parts.append(np.fromiter((known.setdefault(c, len(known)) for c in chunks), np.uint32, len(chunks)))
    counts, groups, pairs, link_ends = _describe_all(encoders, list(known))
    spoilt = counts[:, 0] < 0
    if spoilt.any():
        parts = [p[:0] if spoilt[p].any() else p for p in parts]
    digests = [hashlib.sha256(";".join(map(groups.__getitem__, p.tolist())).encode()).digest() if len(p) else b"" for p in parts]
    used = np.concatenate(parts)
    distinct, links = np.unique(pairs, return_inverse=True)
    times = np.repeat(np.bincount(used, minlength=len(counts)), np.diff(link_ends))
    totals = np.bincount(links, weights=times, minlength=len(distinct)).astype(np.int64)
    return {"block": uuid.uuid4().hex, "doc_ids": ids, "doc_ends": np.cumsum([len(p) for p in parts]), "chunks": _pack(used), "digests": digests,
            "chunk_counts": _pack(np.maximum(counts, 0).ravel()), "links": _pack(links),
            "pairs": distinct, "counts": totals}


_BLOCK_TYPES = pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("chunks", pa.binary()),
                          ("digests", pa.list_(pa.binary())), ("chunk_counts", pa.binary()), ("links", pa.binary()),
                          ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def describe_blocks(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and align all documents; one row per block of neighbouring documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_dir not in _encoders:
            _encoders[tokenizer_dir] = Encoders(tokenizer_dir)
        ids, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            row = _describe_block(_encoders[tokenizer_dir], ids, texts)
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _BLOCK_TYPES], schema=_BLOCK_TYPES)

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                piece = batch.slice(first, 500)
                texts += piece.column(1).to_pylist()
                ids += piece.column(0).to_pylist()
                held += sum(len(t or "") for t in texts[-piece.num_rows:])
                if held > BLOCK_CHARS:
                    yield close()
                    ids, texts, held = [], [], 0
        if ids:
            yield close()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, BLOCK)


def pair_totals(blocks: DataFrame) -> DataFrame:
    """``pair, total, best``: how many links of the corpus join two ids, and whether no other A id is linked more often with the B id."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("total"))
    b = F.pmod("pair", F.lit(B_IDS))
    return pairs.select("pair", "total", (F.col("total") == F.max("total").over(Window.partitionBy(b))).alias("best"))


SUMMARY = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block, once its pairs' totals are known."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            chunks, counts, links = (_unpack(row[name].as_py()) for name in ("chunks", "chunk_counts", "links"))
            counts = counts.reshape(-1, 4)
            pairs, order = row["pairs"].values.to_numpy(), row["known"].values
            known, totals, best = (order.field(name).to_numpy(zero_copy_only=False) for name in ("pair", "total", "best"))
            at = np.argsort(known)[np.searchsorted(np.sort(known), pairs)] if len(pairs) else np.zeros(0, np.int64)
            per_link = np.stack([best[at].astype(np.int64), totals[at].astype(np.int64)]) if len(pairs) else np.zeros((2, 0), np.int64)
            sums, ends = np.zeros((2, len(links) + 1), np.int64), _bounds(counts[:, 3])
            np.cumsum(per_link[:, links], axis=1, out=sums[:, 1:])
            per_chunk = np.vstack([counts.T, sums[:, ends[1:]] - sums[:, ends[:-1]]])
            running = np.zeros((6, len(chunks) + 1), np.int64)
            np.cumsum(per_chunk[:, chunks], axis=1, out=running[:, 1:])
            doc_ends = row["doc_ends"].values.to_numpy()
            columns = running[:, doc_ends] - running[:, np.concatenate([[0], doc_ends[:-1]])]
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values, *map(pa.array, columns), pa.array([d.hex() for d in row["digests"].as_py()])],
                                             names=[c.split()[0] for c in SUMMARY.split(", ")])


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its A and B tokens, groups, links, links that are the commonest of
    their B id in the corpus, the sum of all links' corpus counts, and a digest of the groups' ids.

    ``tokenizer_dir`` (``TOKENIZER_DIR`` if not given) must be readable on every executor."""
    blocks = materialize(describe_blocks(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], id_col, text_col), "aligned-blocks")
    totals = materialize(pair_totals(blocks), "pair-totals")
    wanted = blocks.select("block", F.explode("pairs").alias("pair"))
    known = wanted.join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("known"))
    none = F.array().cast("array<struct<pair:bigint,total:bigint,best:boolean>>")
    joined = blocks.drop("counts").join(known, "block", "left").withColumn("known", F.coalesce("known", none))
    return joined.mapInArrow(_summarise, SUMMARY)


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
