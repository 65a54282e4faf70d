"""URL filters: the longest matching allow or block rule of every page.

A rule names a host and a path prefix; it holds for the host and all its subdomains. Hosts
are written backwards (``org.example``), so a rule is an interval of sorted keys, and rules
for the same host nest. Each url gets one key per enclosing host. Keys and rules are dealt
into ranges and sorted; one sweep per range keeps a stack of the rules it is inside of, and
the top of the stack is the longest rule of that host. The longest over all hosts wins.

A rule that spans several ranges is copied to each. Equal urls are told apart by a row
number, so even one url that makes up most rows spreads over ranges.

Null urls and urls without ``://`` have an empty host and path. Without a rule, the
verdict is ``allow``. Repeated rows are judged each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import materialize

# Verdict, host and path prefix.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
NO_RULE = "allow"
SAMPLED_KEYS = 20_000
_HOST_END, _TOP = "\x01", "\U0010FFFF"


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Lower-cased host and path of a url (both empty without ``://``)."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substr(rest, F.length(host) + 1)


def host_key(host: F.Column) -> F.Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``."""
    spark = pages.sparkSession
    host, path = split_url(F.col(url_col).cast("string"))
    urls = materialize(pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
                       .withColumn("row_number", F.monotonically_increasing_id()), "url-rows")
    rules = rules.select(F.concat(host_key(F.col("host")), F.lit(_HOST_END), "path").alias("key"),
                         F.concat("host", "path").alias("rule"), "verdict", F.size(F.split("host", r"\.")).alias("depth"))
    depths = [r[0] for r in rules.select("depth").distinct().collect()]  # few: labels in a host name
    labels = F.reverse(F.split("host", r"\."))
    scopes = F.filter(F.array(*(F.lit(d) for d in depths)).cast("array<int>"), lambda d: d <= F.size(labels))
    keys = (urls.select("row_number", "path", labels.alias("labels"), F.explode(scopes).alias("depth"))
            .select("row_number", F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("depth")), "."), F.lit(_HOST_END), "path",
                                           F.lit("\x00"), F.lpad(F.hex(F.xxhash64("row_number")), 16, "0")).alias("key")))
    keys = materialize(keys, "url-keys")
    share = min(1.0, SAMPLED_KEYS / max(1, keys.count()))  # the sample stays this small at any size
    sample = sorted(r.key for r in keys.select("key").sample(share, seed=1).collect())
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []

    def place_urls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(range=[bisect_right(splits, k) for k in b["key"]], rule=None, verdict=None)[["range", "key", "row_number", "rule", "verdict"]]

    def place_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["range"] = [list(range(bisect_right(splits, k), bisect_left(splits, k + _TOP) + 1)) for k in b["key"]]
            yield b.explode("range").assign(row_number=-1)[["range", "key", "row_number", "rule", "verdict"]]

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, stack = None, []
        for b in batches:
            found = []
            for part, key, row, rule, verdict in zip(b["range"], b["key"], b["row_number"], b["rule"], b["verdict"]):
                if part != at:
                    at, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if row < 0:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((row, *stack[-1][1:]))
            yield pd.DataFrame(found, columns=["row_number", "rule", "verdict"])

    placed = "range int, key string, row_number long, rule string, verdict string"
    events = keys.mapInPandas(place_urls, placed).union(rules.select("key", "rule", "verdict").mapInPandas(place_rules, placed))
    hits = (events.repartition(ranges, "range").sortWithinPartitions("range", "key", "row_number")
            .mapInPandas(sweep, "row_number long, rule string, verdict string"))
    best = hits.groupBy("row_number").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return (urls.join(best, "row_number", "left").drop("row_number")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(NO_RULE))}).drop("best"))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
