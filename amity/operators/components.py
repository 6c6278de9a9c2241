"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.sources import store


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """The component of every vertex that occurs in ``edges``.

    Returns ``id, component`` with the smallest id of the component.  Self
    loops, repeated edges and either direction are fine; null ends are ignored.

    Each round merges every vertex into its smallest neighbour in a shuffled
    order of ids and keeps the edges that are left between merged vertices.  The
    shuffled order shrinks long chains by a constant factor a round, so the
    number of rounds grows with the logarithm of the graph.  ``xxhash64`` of one
    long is a bijection, so no two ids mix.  Every round is stored, which keeps
    plans short and survives lost executors.
    """
    spark = edges.sparkSession
    work = store.new_workspace(spark, "components")
    pairs = store.store_table(
        edges.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b"))
        .where("a is not null and b is not null"), f"{work}/edges")
    left = pairs.where("a <> b").select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"))
    merges = []
    while not left.isEmpty():
        step = len(merges)
        merge = left.union(left.select("v", "u")).groupBy("u").agg(F.min("v").alias("to")).where("to < u") \
            .select(F.col("u").alias("from"), "to")
        merge = store.store_table(merge, f"{work}/merge-{step}")
        merges.append(merge)
        for end, other in (("u", "v"), ("v", "u")):
            left = left.join(merge, left[end] == merge["from"], "left").select(F.coalesce("to", end).alias(end), other)
        left = store.store_table(left.where("u <> v").select("u", "v"), f"{work}/left-{step}")
    nodes = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct() \
        .withColumn("root", F.xxhash64("id"))
    for merge in merges:
        nodes = nodes.join(merge, nodes["root"] == merge["from"], "left") \
            .select("id", F.coalesce("to", "root").alias("root"))
    nodes = store.store_table(nodes, f"{work}/roots")
    names = nodes.groupBy(F.col("root").alias("of")).agg(F.min("id").alias("component"))
    return nodes.join(names, F.col("root") == F.col("of")).select("id", "component")
