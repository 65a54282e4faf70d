"""Landed topic records as a stream addressed by offset, at a limited rate.

:func:`append_to_log` keeps records in files sorted by (partition, offset), with an index of
the offsets each file holds. The ``offset_log`` source reads such a log: every micro-batch
takes the next ``limit`` messages of each topic partition, however the offsets are spaced,
whatever the order in which files were written. One task reads each file's part of a range.

After a restart Spark repeats a micro-batch that had not finished, but does not tell a source
where the finished ones ended. The job therefore stores each partition's offsets with its
micro-batch (option ``progress``, a table with ``partition_id`` and ``last_offset``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Records are read a few thousand at a time, so row groups are small: a range reads only those it meets.
ROW_GROUP_BYTES = 1 << 20
LOG_SCHEMA = "partition_id bigint, msg_offset bigint, broker_ts timestamp, value binary"
ARROW_SCHEMA = pa.schema([("partition_id", pa.int64()), ("msg_offset", pa.int64()), ("broker_ts", pa.timestamp("us", "UTC")), ("value", pa.binary())])


def append_to_log(messages: DataFrame, log: str) -> str:
    """Add records to the log at ``log``; they are readable once their index is written."""
    part = f"{log}/records/{uuid.uuid4().hex}"
    columns = [F.col(c.split()[0]).cast(c.split()[1]) for c in LOG_SCHEMA.split(", ")]
    ordered = messages.select(*columns).repartitionByRange("partition_id", "msg_offset").sortWithinPartitions("partition_id", "msg_offset")
    ordered.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(part)
    written = messages.sparkSession.read.schema(LOG_SCHEMA).parquet(part)
    index = written.groupBy("partition_id", F.col("_metadata.file_path").alias("file")).agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
    index.coalesce(1).write.mode("append").parquet(f"{log}/index")
    return log


def _read(path: str, columns: list[str], where=None) -> pa.Table | None:
    """A small Parquet table, or None if it doesn't exist yet."""
    fs, root = pyarrow.fs.FileSystem.from_uri(path)
    if fs.get_file_info(root).type == pyarrow.fs.FileType.NotFound:
        return None
    return pyarrow.dataset.dataset(root, filesystem=fs, format="parquet").to_table(columns, filter=where)


@dataclass
class FileRange(InputPartition):
    """Messages of one topic partition in one file: ``after < offset <= upto``."""

    file: str
    partition_id: int
    after: int
    upto: int

    @property
    def where(self) -> pyarrow.dataset.Expression:
        offset = pyarrow.dataset.field("msg_offset")
        return (pyarrow.dataset.field("partition_id") == self.partition_id) & (offset > self.after) & (offset <= self.upto)


class OffsetLogReader(DataSourceStreamReader):
    """Offsets are ``{partition: last offset taken}``."""

    def __init__(self, options) -> None:
        self.log, self.progress, self.limit = options["path"], options.get("progress"), int(options.get("limit", 3000))
        self.taken: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {}

    def _stored(self) -> dict[str, int]:
        rows = _read(self.progress, ["partition_id", "last_offset"]) if self.progress else None
        taken: dict[str, int] = {}
        for row in rows.to_pylist() if rows else []:
            taken[str(row["partition_id"])] = max(row["last_offset"], taken.get(str(row["partition_id"]), -1))
        return taken

    def _files(self) -> dict[str, list[dict]]:
        """Files of each topic partition in order of offsets."""
        files: dict[str, list[dict]] = {}
        index = _read(f"{self.log}/index", ["partition_id", "file", "first_offset", "last_offset", "messages"])
        for row in sorted(index.to_pylist() if index else [], key=lambda r: r["first_offset"]):
            files.setdefault(str(row["partition_id"]), []).append(row)
        return files

    def latestOffset(self) -> dict:
        taken = dict(self._stored() if self.taken is None else self.taken)
        for partition, files in self._files().items():
            left, after = self.limit, taken.get(partition, -1)
            for file in files:
                if not left:
                    break
                if file["last_offset"] <= after:
                    continue
                if file["first_offset"] > after and file["messages"] <= left:
                    after, left = file["last_offset"], left - file["messages"]
                    continue
                rest = FileRange(file["file"], int(partition), after, file["last_offset"])
                offsets = _read(rest.file, ["msg_offset"], rest.where).column(0).slice(0, left)
                after, left = offsets[-1].as_py(), left - len(offsets)
            if after >= 0:
                taken[partition] = after
        self.taken = taken
        return taken

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        self.taken = end
        return [FileRange(file["file"], int(partition), start.get(partition, -1), end[partition])
                for partition, files in self._files().items() if partition in end
                for file in files if file["last_offset"] > start.get(partition, -1) and file["first_offset"] <= end[partition]]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(partition.file)
        for batch in pyarrow.dataset.dataset(path, filesystem=fs, format="parquet").to_batches(columns=ARROW_SCHEMA.names, filter=partition.where):
            yield from pa.Table.from_batches([batch]).cast(ARROW_SCHEMA).to_batches()


class OffsetLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "offset_log"

    def schema(self) -> str:
        return LOG_SCHEMA

    def streamReader(self, schema) -> OffsetLogReader:
        return OffsetLogReader(self.options)


def offset_log_stream(spark: SparkSession, log: str, progress: str, limit: int = 3000) -> DataFrame:
    """Stream the log at ``log``, ``limit`` messages of every topic partition at a time."""
    spark.dataSource.register(OffsetLog)
    return spark.readStream.format("offset_log").option("progress", progress).option("limit", limit).load(log)
