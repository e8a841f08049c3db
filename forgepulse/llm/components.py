"""Connected components of a graph held in DataFrames.

Each round every node points at one of its neighbours (or itself), chosen as
the smallest under a fresh hash order, and each edge moves to the nodes that
its ends point at. Fresh orders make long chains shrink by a constant share per
round, so the number of rounds grows with the logarithm of the largest
component. Nothing but "are edges left" reaches the driver, and pointing is a
min aggregate, so a hub with very many edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); nodes of one component share one root.

    Loops and repeated edges are allowed; a row with a null end is left out.
    """
    kind = edges.schema["a"].dataType.simpleString()
    edges = staged(edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct(), "edges")
    roots = None
    salt = 0
    while True:
        salt += 1
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        order = F.struct(F.xxhash64("near", F.lit(salt)).alias("h"), F.col("near").alias("n"))
        own = F.struct(F.xxhash64("node", F.lit(salt)).alias("h"), F.col("node").alias("n"))
        points = staged(both.groupBy("node").agg(F.min(F.least(order, own)).alias("best"))
                        .select("node", F.col("best.n").alias("target")), "pointers")
        if roots is None:
            roots = points.select("node", F.col("target").alias("root"))
        else:
            step = points.select(F.col("node").alias("root"), F.col("target"))
            roots = staged(roots.join(step, "root", "left").select(
                "node", F.coalesce("target", "root").cast(kind).alias("root")), "roots")
        left = points.select(F.col("node").alias("a"), F.col("target").alias("a2"))
        right = points.select(F.col("node").alias("b"), F.col("target").alias("b2"))
        edges = staged(edges.join(left, "a").join(right, "b").filter(F.col("a2") != F.col("b2")).select(
            F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return roots
