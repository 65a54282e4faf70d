"""File sinks: JSON records, Parquet tables and CSV archives.

Every writer takes its target path as an argument. Jobs that must be
re-runnable write a new folder or replace exactly the partitions they own.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame


def write_json_records(df: DataFrame, path: str) -> str:
    """One JSON object per row. Part files follow partition order, so a sorted
    DataFrame is written in result order."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a Parquet table in one write job."""
    if partition_by:
        df = df.sortWithinPartitions(*partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], order_by: list[str] | None = None) -> str:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite),
    so re-running a day replaces that day and leaves the others. Rows are
    sorted by partition within each task, so a task keeps one file open at a
    time; no partition value is funnelled through a single task. ``order_by`` columns
    order the rows of each file and are not written."""
    order_by = order_by or []
    (df.sortWithinPartitions(*partition_by, *order_by).drop(*order_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    return path


def read_or_empty(spark, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty DataFrame of ``schema`` when it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_named_files(lines: DataFrame, folder: str, name_col: str, line_col: str = "line") -> str:
    """One text file per ``name_col`` value directly below ``folder``, each line ending with a newline.

    All tasks write parts of every file. Then one task per file copies its parts together, a
    few megabytes at a time, and once all are whole they are renamed into place, so readers
    never see half a file. Where a file is already there, its lines come first in the new one."""
    parts = f"_parts-{uuid.uuid4().hex}"
    lines.select(name_col, line_col).sortWithinPartitions(name_col).write.partitionBy(name_col).text(f"{folder}/{parts}")
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    sources = [f.base_name for f in fs.get_file_info(pyarrow.fs.FileSelector(f"{root}/{parts}")) if f.type == pyarrow.fs.FileType.Directory]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        for source in (s for batch in batches for s in batch["source"]):
            name, whole = unquote(source.split("=", 1)[1]), f"{parts}/{uuid.uuid4().hex}"
            found = fs.get_file_info(pyarrow.fs.FileSelector(f"{root}/{parts}/{source}"))
            paths = sorted(f.path for f in found if f.base_name.startswith("part-"))
            if fs.get_file_info(f"{root}/{name}").type == pyarrow.fs.FileType.File:
                paths.insert(0, f"{root}/{name}")
            with fs.open_output_stream(f"{root}/{whole}") as out:
                for path in paths:
                    with fs.open_input_stream(path) as part:
                        shutil.copyfileobj(part, out, 8 << 20)
            yield pd.DataFrame({"name": [name], "whole": [whole]})

    if sources:
        todo = lines.sparkSession.createDataFrame([(s,) for s in sources], "source string").repartition(len(sources), "source")
        for row in todo.mapInPandas(join, "name string, whole string").collect():
            fs.move(f"{root}/{row.whole}", f"{root}/{row.name}")
    fs.delete_dir(f"{root}/{parts}")
    return folder
