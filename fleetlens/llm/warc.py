"""Web archives (WARC): write pages as records, read them back, reassemble segments.

Writing. A page becomes a ``response`` record: an HTTP answer with chunked transfer
framing. A block longer than ``SEGMENT_BYTES`` continues in ``continuation`` records that
name the first one as their origin. Of pages with equal payloads of at least
``REVISIT_BYTES``, the one with the largest id is stored; the others become ``revisit``
records that refer to it. Every record is a gzip member of its own.

Reading. Files are read record by record. Continuations meet at their origin's id in a
shuffle, are ordered by segment number, checked against the total length, and stripped of
the chunked framing. Segments may lie in any file and any order.

A null payload is an empty one. Rows without a page id are never referred to. Rows that
repeat a page id are archived each. Only files listed by finished tasks are read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import broadcast_if_small, materialize, work_folder

SEGMENT_BYTES = 4 << 10
CHUNK_BYTES = 2 << 10
REVISIT_BYTES = 1000
MAX_BROADCAST_IDS = 1_000_000
READ_BYTES = 1 << 20
DATE = "2024-03-01T00:00:00Z"
SEGMENTS = ("record_id string, record_type string, page_id long, refers_to long, digest string, "
            "segment int, total long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP/1.1 chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[k:k + size] for k in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("chunk does not end where its length says")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None)
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, serial: int,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """All records of one page."""
    sha1 = hashlib.sha1(payload)
    name = f"<urn:x-page:{page_id}:{sha1.hexdigest()}>"
    digest = base64.b32encode(sha1.digest()).decode()
    target = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    common = {"WARC-Date": DATE, "WARC-Target-URI": target, "X-Page-ID": page_id, "X-Row": serial, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Profile": profile,
                      "WARC-Refers-To": f"<urn:x-page:{refers_to}:{sha1.hexdigest()}>", **common}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    yield record({"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Segment-Number": 1 if len(parts) > 1 else None, **common}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{serial}:{k}>", "WARC-Date": DATE,
                      "WARC-Target-URI": target, "WARC-Segment-Origin-ID": name, "X-Row": serial, "WARC-Segment-Number": k,
                      "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part)


def write_archive(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder``, new and reachable from all
    executors; returns the list of files written."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = materialize(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
                        .where(F.col("bytes") >= REVISIT_BYTES), "archive-digests")
    stored = known.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stored = materialize(stored.select(F.col("digest").alias("known"), "refers_to"), "archive-stored")
    rows = (pages.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("serial"))
            .join(broadcast_if_small(stored, MAX_BROADCAST_IDS), (F.sha1("payload") == F.col("known")) & (F.octet_length("payload") >= REVISIT_BYTES), "left")
            .select("page_id", "url", "payload", "serial", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, n = None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    fs.create_dir(root)
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, body, serial, refers_to = (v.as_py() for v in row)
                for packed in page_records(page_id, url, body, refers_to, serial, segment_bytes):
                    out.write(packed)
                    n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    return materialize(rows.mapInArrow(write, "file string, n_records long"), "archive-files")


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip-per-record archive."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        head, _, tail = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, tail[:int(headers["Content-Length"])]


def read_segments(files: DataFrame, folder: str) -> DataFrame:
    """One row per record: its type, page, origin (its own id for first records) and block."""

    def page(name: str | None) -> int | None:
        return int(name.strip("<>").split(":")[2]) if name else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                            ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for h, block in records_in(stream):
                        digest = h.get("WARC-Payload-Digest")
                        own, total = h.get("X-Page-ID"), h.get("WARC-Segment-Total-Length")
                        # A page that was archived twice has two records of one name; its row tells them apart.
                        rows.append((f'{h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"])}{h["X-Row"]}', h["WARC-Type"], int(own) if own else None,
                                     page(h.get("WARC-Refers-To")), base64.b32decode(digest[5:]).hex() if digest else None,
                                     int(h.get("WARC-Segment-Number", 0)), int(total) if total else None, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # A given number of partitions stays; small ones would otherwise be merged into a single task.
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, SEGMENTS)


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per page record with its whole, unframed ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``. Missing or surplus segments raise an error."""
    single = segments.where("segment = 0")
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (segments.where("segment > 0").groupBy("record_id")
              .agg(F.max(F.when(F.col("segment") == 1, F.struct("record_type", "page_id", "refers_to", "digest"))).alias("first"),
                   F.max("total").alias("total"), parts.alias("parts"))
              .select("record_id", "first.*", "total", F.col("parts.segment").alias("numbers"), F.col("parts.block").alias("blocks")))
    whole = single.select("record_id", "record_type", "page_id", "refers_to", "digest", F.octet_length("block").cast("long").alias("total"),
                          F.array(F.lit(1)).alias("numbers"), F.array("block").alias("blocks")).unionByName(joined)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes, digests = [], [], []
            for name, kind, digest, total, numbers, blocks in zip(*(batch.column(k) for k in (0, 1, 4, 5, 6, 7))):
                block = b"".join(b.as_py() for b in blocks.values)
                if numbers.as_py() != list(range(1, len(numbers) + 1)) or len(block) != total.as_py():
                    raise ValueError(f"record {name} lacks a segment or has one too many")
                head, _, body = block.partition(b"\r\n\r\n")
                fields = {k.lower(): v for k, v in (line.split(b": ", 1) for line in head.split(b"\r\n")[1:])}
                if kind.as_py() == "revisit":
                    payloads.append(None)
                    sizes.append(int(fields[b"content-length"]))
                    digests.append(digest.as_py())
                    continue
                payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                payloads.append(payload)
                sizes.append(len(payload))
                digests.append(hashlib.sha1(payload).hexdigest())
                if digests[-1] != digest.as_py():
                    raise ValueError(f"payload of record {name} does not match its digest")
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1), batch.column(3), pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.string()), pa.array(payloads, pa.binary())],
                                             names=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return whole.mapInArrow(decode, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each page's record."""
    folder = work_folder(spark, "archive")
    files = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return reassemble(read_segments(files, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
