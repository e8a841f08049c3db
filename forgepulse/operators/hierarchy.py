"""Tree walks as joins.

The walk from the root takes one level at a time: each level is one distributed join of the current frontier with the node or
edge table, so the work is proportional to (nodes x depth) and the number of
Spark jobs to the depth of the deepest tree. Each level is checkpointed to
the shared folder, so lineage and plans never grow with the depth and a lost
executor only recomputes the current level. The closure of all chains needs no
levels and doubles their length each round instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.store import ensure_checkpoint_dir

def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _collect_levels(levels: list[DataFrame]) -> DataFrame:
    """Union of all levels; each is a checkpoint, so the union's lineage is flat."""
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def descend_from_root(nodes: DataFrame, root_key: int = 1) -> DataFrame:
    """Nodes reachable from ``root_key`` by child links, with ``depth``, ``path`` and ``manager``.

    ``nodes`` has ``tenant, key, parent, userid`` with one row per
    ``(tenant, key)``. ``manager`` is the userid of the nearest proper ancestor
    that has one. The root is never anyone's child, so a cycle that runs
    through it cannot be followed back; cycles elsewhere are never reached.
    """
    base = nodes.select("tenant", "key", "parent", "userid").persist()
    frontier = base.filter(F.col("key") == root_key).select(
        "tenant", "key", F.lit(0).alias("depth"), F.array(F.col("key")).alias("path"),
        F.lit(None).cast("string").alias("manager"),
        F.col("userid").alias("_carry"))
    frontier = _cut(frontier)
    children = base.filter(F.col("key") != root_key)
    levels = [frontier]
    while True:
        up = frontier.select("tenant", F.col("key").alias("parent"), F.col("depth").alias("_d"),
                             F.col("path").alias("_p"), F.col("_carry").alias("_m"))
        nxt = children.join(up, ["tenant", "parent"]).select(
            "tenant", "key", (F.col("_d") + 1).alias("depth"), F.concat("_p", F.array("key")).alias("path"),
            F.col("_m").alias("manager"), F.coalesce("userid", "_m").alias("_carry"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = _collect_levels(levels).drop("_carry")
    base.unpersist()
    return out


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """``(tenant, ancestor, descendant, depth)`` for every chain of ``employee -> manager`` links.

    Each round doubles the length of the chains: the longest ones found so far
    are continued by all known ones, so the rounds grow with the logarithm of the
    depth. ``depth`` is the shortest chain's; links that loop end where they
    bring nothing new, and self pairs are never produced.
    """
    pairs = edges.filter(F.col("manager").isNotNull() & (F.col("manager") != F.col("employee"))).select(
        "tenant", F.col("manager").alias("ancestor"), F.col("employee").alias("descendant"),
        F.lit(1).alias("depth")).distinct()
    pairs, length = _cut(pairs), 1
    while True:
        longest = pairs.filter(F.col("depth") == length)
        if longest.isEmpty():
            return pairs
        onward = pairs.select("tenant", F.col("descendant").alias("middle"), F.col("ancestor").alias("top"),
                              F.col("depth").alias("more"))
        longer = longest.withColumnRenamed("ancestor", "middle").join(onward, ["tenant", "middle"]).filter(
            F.col("top") != F.col("descendant")).select("tenant", F.col("top").alias("ancestor"), "descendant",
                                                        (F.col("depth") + F.col("more")).alias("depth"))
        pairs = _cut(pairs.unionByName(longer).groupBy("tenant", "ancestor", "descendant").agg(
            F.min("depth").cast("int").alias("depth")))
        length *= 2
