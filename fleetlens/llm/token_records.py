"""Token ids as length-delimited binary records, with an index for shuffled reads.

File format: one record per document, back to back:

    length of the payload, 8 bytes | masked CRC-32 of those 8 bytes, 4 bytes
    payload: the token ids, 2 or 4 bytes each | masked CRC-32 of the payload, 4 bytes

All numbers are little-endian. Masking rotates the checksum by 15 bits and adds
0xA282EAD8, so a record may itself hold records. Documents lie in ascending id order,
across files too. The index, a Parquet table beside the files, has one row per document
with file, offset and length, so a trainer can read any order of documents; only files
that the index names count, so a task that was lost and rerun leaves no duplicates.

A null text encodes as an empty one: a record of the end id alone. Rows that share an
id stay together; rows without an id come first.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import textbytes as tb
from fleetlens.session import work_folder

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
ENCODE_BLOCK = 2 << 20
# Words whose ids a worker remembers; beyond that it starts afresh.
MEMORY_WORDS = 1_200_000
INDEX_SCHEMA = "id long, file string, part int, offset long, length long, width int, n_tokens long, tokens_before long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record, after checking length and checksums."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if masked_crc(record[:8]) != check or length != len(payload) or masked_crc(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return payload


# Bytes by how they may be cut apart: 0 white space, 1 ASCII letters, 2 ASCII digits and
# marks, 3 bytes that stay with their neighbours (apostrophes open endings such as 's,
# bars are part of special tokens, and bytes beyond ASCII may be letters or marks).
_CUTS = np.full(256, 2, dtype=np.uint8)
_CUTS[~tb.SPACED] = 0
_CUTS[tb.byte_set((0x41, 0x5A), (0x61, 0x7A))] = 1
_CUTS[tb.byte_set((0x27, 0x27), (0x7C, 0x7C), (0x80, 0xFF))] = 3
SEPARATOR = "|"


def word_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of words, cut further between ASCII letters and ASCII digits or marks."""
    starts, ends = tb.find_words(data, bounds, tb.SPACED)
    kind = _CUTS[data]
    inner = np.flatnonzero((kind[1:] ^ kind[:-1]) == 3) + 1  # 1 beside 2, or 0 beside 3
    inner = inner[(kind[inner] != 0) & (kind[inner - 1] != 0)]
    inner = inner[~np.isin(inner, bounds, kind="sort")]
    return np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))


class WordEncoder:
    """Encodes whole texts with a tokenizer that handles each piece of a word on its own.

    That holds for pre-tokenizers that drop white space and keep letters apart from digits
    and marks. A text's ids are then those of its pieces in turn, so each distinct piece is
    encoded once and remembered; numpy puts the texts together."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.folds_case = '"Lowercase"' in json.dumps(json.loads(definition)["normalizer"])
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # sorted hashes of the pieces, and where each one's ids are
        self.slots = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # Lines of many words cost less than single words; a separator shows where each ends.
        lines = [k for k, w in enumerate(words) if SEPARATOR not in w] if len(self.separator) == 1 else []
        alone = sorted(set(range(len(words))) - set(lines))
        order = lines + alone
        texts = [f" {SEPARATOR} ".join([words[k] for k in lines[i:i + 50]] + [""]) for i in range(0, len(lines), 50)]
        joined = np.array([x for e in self._encode(texts) for x in e.ids], dtype=np.uint32)
        closing = joined == self.separator[0]
        sizes = np.diff(np.flatnonzero(closing), prepend=-1) - 1
        single = [e.ids for e in self._encode([words[k] for k in alone])]
        ids = np.concatenate([joined[~closing], np.array([x for e in single for x in e], dtype=np.uint32)])
        sizes = np.concatenate([sizes, np.array([len(e) for e in single], dtype=np.int64)])
        n = len(self.slots)
        while len(self.ends) < n + len(words) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < self.used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[n + 1:n + 1 + len(words)] = self.used + np.cumsum(sizes, dtype=np.int64)
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        known = np.concatenate([self.known, hashes[order]])
        slots = np.concatenate([self.slots, np.arange(n, n + len(words))])
        rank = np.argsort(known, kind="stable")
        self.known, self.slots = known[rank], slots[rank]

    def _encode(self, texts: list[str]) -> Iterator:
        for first in range(0, len(texts), 1000):
            yield from self.tokenizer.encode_batch_fast(texts[first:first + 1000], add_special_tokens=False)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each closed by ``end_id``, and each row's range among them."""
        firsts, lasts = word_pieces(data, bounds)
        hashes = tb.span_hashes(data, firsts, lasts, self.folds_case)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > max(MEMORY_WORDS, len(distinct)):
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            spans = zip(firsts[at[new]].tolist(), lasts[at[new]].tolist())
            self._learn(distinct[new], [data[s:e].tobytes().decode("utf-8", "replace") for s, e in spans])
        slots = self.slots[np.searchsorted(self.known, distinct)][which]
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ends = before[np.searchsorted(firsts, bounds)] + np.arange(len(bounds))  # with one end id after each row
        out = np.full(int(ends[-1]), end_id, dtype=np.uint32)
        inside = np.ones(len(out), dtype=bool)
        inside[ends[1:] - 1] = False
        out[inside] = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return out, ends


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int = END_ID,
                        id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every text and write records and index below ``folder``; returns the index's path.

    ``folder`` must be new and reachable from all executors. ``tokenizer_path`` is a
    tokenizers JSON file on the driver whose pre-tokenizer drops white space."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    largest = max([end_id, *(json.loads(definition)["model"]["vocab"]).values()])
    width = 2 if largest < 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        offset = tokens = 0
        out = None
        try:
            for batch in batches:
                for first, end, data, bounds in tb.text_blocks(batch.column(1), ENCODE_BLOCK):
                    if out is None:
                        fs.create_dir(root)
                        out = fs.open_output_stream(f"{root}/{name}")
                    ids, at = encoder.encode(data, bounds, end_id)
                    raw = memoryview(ids.astype(f"<u{width}").tobytes())
                    records = [frame(raw[a * width:b * width]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    out.write(b"".join(records))
                    sizes, n = np.fromiter(map(len, records), np.int64, len(records)), np.diff(at)
                    rows = end - first
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, rows), pa.array([name] * rows), pa.array([part] * rows, pa.int32()),
                         pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([width] * rows, pa.int32()),
                         pa.array(n), pa.array(tokens + np.cumsum(n) - n)],
                        names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])
                    offset, tokens = offset + int(sizes.sum()), tokens + int(n.sum())
        finally:
            if out is not None:
                out.close()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    index = f"{folder}/index.parquet"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return index


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back: ``id``, ``start`` (tokens of all documents before), ``n_tokens``
    and ``ids`` (the payload as 4-byte little-endian ids)."""
    index = spark.read.parquet(f"{folder}/index.parquet")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "file_start", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = index.join(F.broadcast(files.select("part", "file_start")), "part").select(  # one row per file
        "id", "file", "offset", "length", "width", (F.col("file_start") + F.col("tokens_before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for piece in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                rows = piece.to_pydict()
                ids = []
                for file, offset, length, width in zip(rows["file"], rows["offset"], rows["length"], rows["width"]):
                    if file != name:
                        name, source = file, fs.open_input_file(f"{root}/{file}")
                    ids.append(np.frombuffer(unframe(source.read_at(length, offset)), dtype=f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(5), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(read, "id long, start long, n_tokens long, ids binary")


def token_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back, and describe each record."""
    return describe_records(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_dir)


def describe_records(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to a new work folder and return position, length and checksum of each."""
    spark = docs.sparkSession
    folder = work_folder(spark, "token-records")
    write_token_records(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_records(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
