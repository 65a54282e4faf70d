"""Database tables as DataFrames, and appends back to them.

A query result is loaded through Spark's JDBC source. Given a numeric or
timestamp column and its bounds, the read is split into parallel range
partitions instead of one connection. Connection options are passed through
and never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Load the result of ``query``; with ``partition_column`` and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                batch_size: int = 500) -> None:
    """Append rows to a database table in batches of ``batch_size`` per round trip."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
