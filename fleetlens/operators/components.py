"""Connected components of a link table, without gathering links anywhere.

Each round every node points to the neighbour (or itself) that comes first in a new
random order, and the links are redrawn between the nodes pointed to. About half of
the nodes leave in each round, whatever the shape of the graph; the pointers of all
rounds are then followed back. Links and pointers are tables in the shared work
folder, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link; the component is named by its
    smallest node. Links with a null end or equal ends are ignored; repeats are harmless."""
    current = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    pointers: list[DataFrame] = []
    while True:
        both = materialize(current.union(current.select("b", "a")).distinct(), "component-links")
        if both.isEmpty():
            break
        rank = F.xxhash64(F.lit(len(pointers)), "node").alias("rank")
        nodes = both.select(F.col("a").alias("node"), F.col("b").alias("to"))
        first = F.min(F.struct(F.xxhash64(F.lit(len(pointers)), "to").alias("rank"), F.col("to")))
        pointer = (nodes.groupBy("node").agg(first.alias("best"))
                   .select("node", F.least(F.struct(rank, F.col("node").alias("to")), "best")["to"].alias("to")))
        pointer = materialize(pointer, "component-pointers")
        pointers.append(pointer)
        redrawn = both.where("a < b").join(pointer, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
        redrawn = redrawn.join(pointer, F.col("b") == F.col("node")).select("a", F.col("to").alias("b"))
        current = redrawn.where("a <> b")
    if not pointers:
        return links.select(F.col(a).alias("node"), F.col(a).alias("component")).limit(0)
    roots = pointers[-1].withColumnRenamed("to", "root")
    for pointer in reversed(pointers[:-1]):
        later = roots.withColumnRenamed("node", "next")
        roots = pointer.join(later, F.col("to") == F.col("next"), "left").select("node", F.coalesce("root", "to").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(roots.join(smallest, "root").select("node", "component"), "components")
