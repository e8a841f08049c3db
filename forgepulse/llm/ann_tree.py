"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded, hashed sample of the vectors; every vector is
then filed under its leaf. A query walks the tree best bin first: a priority
queue holds the branches seen so far, the closest is opened next, and leaves
come out in the order in which they promise neighbours. How many leaves are
visited is calibrated, not guessed: for a few hundred queries the true
neighbours are found by comparing with all rows, and visits widen until the
leaves of at least ``recall`` of them are covered.

Leaves meet their queries in a shuffle. Leaves and query lists are cut into
blocks of bounded size, so a leaf with a third of all vectors becomes many
tasks. Equal vectors are collapsed first, keeping the smallest ids, which are
the only ones that can be among the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, staged

FIT_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEVELS = 2  # a fixed depth: a query then meets as many leaves in a large table as in a small one
LEAF_ROWS = 250  # sampled rows at which a node is no longer split
BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256
RECALL = 0.97


@dataclass(frozen=True)
class Node:
    """A node's child centres and children; a leaf has a number instead."""

    centres: np.ndarray | None
    children: tuple[Node, ...]
    leaf: int = -1


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Labels of a spherical k-means; x has unit rows."""
    centres = x[rng.choice(len(x), k, replace=False)]
    labels = np.zeros(len(x), dtype=int)
    for _ in range(rounds):
        labels = (x @ centres.T).argmax(axis=1)
        for j in range(k):
            members = x[labels == j]
            total = members.sum(axis=0) if len(members) else x[rng.integers(len(x))]
            centres[j] = total / max(np.linalg.norm(total), 1e-12)
    return labels


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS,
             levels: int = LEVELS) -> tuple[Node, int]:
    """The tree over unit vectors and its number of leaves."""
    rng = np.random.default_rng(5)
    count = 0

    def grow(x: np.ndarray, level: int) -> Node:
        nonlocal count
        if len(x) > leaf_rows and level < levels:
            labels = _k_means(x, branches, rng)
            parts = [x[labels == j] for j in range(branches)]
            parts = [part for part in parts if len(part)]
            if len(parts) > 1:
                totals = np.array([part.sum(axis=0) for part in parts])
                centres = totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-12)
                return Node(centres, tuple(grow(part, level + 1) for part in parts))
        count += 1
        return Node(None, (), count - 1)

    return grow(sample, 0), count


def assign_leaves(tree: Node, x: np.ndarray) -> np.ndarray:
    """Leaf of every row: at each node the child with the closest centre."""
    leaves = np.zeros(len(x), dtype=np.int32)
    pending = [(tree, np.arange(len(x)))]
    while pending:
        node, rows = pending.pop()
        if node.centres is None:
            leaves[rows] = node.leaf
        elif len(rows):
            nearest = (x[rows] @ node.centres.T).argmax(axis=1)
            pending.extend((child, rows[nearest == j]) for j, child in enumerate(node.children))
    return leaves


def leaves_in_order(tree: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first walk."""
    queue: list[tuple[float, int, Node]] = [(0.0, 0, tree)]
    pushed, order = 0, []
    while queue and len(order) < visits:
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            order.append(node.leaf)
            continue
        for closeness, child in zip((node.centres @ query).tolist(), node.children, strict=True):
            pushed += 1
            heapq.heappush(queue, (-closeness, pushed, child))
    return order


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def exact_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair in double precision; equal rows give equal results wherever they stand."""
    dots = (a * b).sum(axis=1)
    return dots / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def block_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> pd.DataFrame:
    """``query_id, vec_id, score``: the k nearest of one block for each query, its own id left out."""
    units = _unit(vectors)
    parts = [slice(i, i + QUERIES_AT_ONCE) for i in range(0, len(queries), QUERIES_AT_ONCE)]
    return pd.concat([_slice_nearest(query_ids[p], queries[p], ids, vectors, units, k) for p in parts])


def _slice_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   units: np.ndarray, k: int) -> pd.DataFrame:
    close = _unit(queries) @ units.T
    close[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        # Rounding differs by position, so everything that may tie with the k-th is scored again.
        bound = np.partition(close, len(ids) - k, axis=1)[:, len(ids) - k] - 1e-9
    else:
        bound = np.full(len(queries), -2.0)
    rows, columns = np.nonzero((close >= bound[:, None]) & (close > -2.0))
    found = pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[columns],
                          "score": exact_cosine(queries[rows], vectors[columns])})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= k)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that take part.

    Vectors that are null, empty, zero or hold a null or non-finite component
    do not; nor do vectors of another length than most (ties: the longer).
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    sound = rows.filter(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)).select(
        "vec_id", x.cast("array<double>").alias("vector"))
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sound.filter(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every row that ``is_query`` selects.

    ``rows`` has ``vec_id`` and ``embedding``. Scores are cosines of the original
    vectors in double precision; ties go to the smaller id. With ``k`` or fewer
    candidates all are returned. Repeated ids count as one candidate.
    """
    spark = rows.sparkSession
    vectors = staged(usable_vectors(rows), "vectors")
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    first = vectors.first()
    if first is None:
        return spark.createDataFrame([], schema)
    dimension = len(first["vector"])

    # k + 1 smallest ids of each distinct vector: a query may be one of them itself.
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    candidates = vectors.dropDuplicates(["vec_id"]).select("*", F.row_number().over(same).alias("copy")).filter(
        F.col("copy") <= k + 1).select("vec_id", "vector")
    total = vectors.count()
    place = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = vectors.filter(place < FIT_ROWS / total).select("vector").limit(2 * FIT_ROWS).toPandas()["vector"]
    tree, leaf_count = fit_tree(_unit(np.stack(sample.to_list())) if len(sample) else np.zeros((0, dimension)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = assign_leaves(tree, _unit(_matrix(batch.column(1), dimension)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "vector", "leaf"])

    filed = staged(map_batches(candidates, file, "vec_id bigint, vector array<double>, leaf int"), "filed-vectors")
    queries = vectors.filter(is_query).dropDuplicates(["vec_id"])
    visits = calibrated_visits(filed, queries, tree, leaf_count, dimension, k, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch.column(1), dimension))
            leaves = [leaves_in_order(tree, unit, visits) for unit in units]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                             ["vec_id", "vector", "leaves"])

    walked = staged(map_batches(queries, walk, "vec_id bigint, vector array<double>, leaves array<int>"), "walks")
    # Each leaf's rows and queries are dealt to as many blocks and lists as keep each within a block's size.
    filed_rows = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked_rows = walked.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("lists"))
    # One row per leaf, and a tree has fewer leaves than sampled rows.
    deal = F.broadcast(staged(filed_rows.join(asked_rows, "leaf"), "leaf-blocks"))
    asked = walked.select("vec_id", "vector", F.explode("leaves").alias("leaf")).join(deal, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), F.col("lists")).cast("int").alias("list"), "vec_id", "vector",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    offered = filed.join(deal, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list"), "vec_id", "vector",
        F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_pydict({"query_id": [], "vec_id": [], "score": []}, schema=_FOUND)
        sides = [(t["vec_id"].to_numpy(), _matrix(t["vector"].combine_chunks(), dimension)) for t in (left, right)]
        return pa.Table.from_pandas(block_nearest(*sides[0], *sides[1], k), schema=_FOUND, preserve_index=False)

    keys = ["leaf", "list", "block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        compare, "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest_of_all(filed: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The exact answer for a bounded set of queries, which every task compares with its own rows."""
    dimension = queries.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column(0).to_numpy(), _matrix(batch.column(1), dimension)
                yield pa.RecordBatch.from_pandas(block_nearest(ids, queries, *own, k), schema=_FOUND,
                                                 preserve_index=False)

    found = map_batches(filed.select("vec_id", "vector"), compare, "query_id bigint, vec_id bigint, score double")
    return _top(found, k)


def calibrated_visits(filed: DataFrame, queries: DataFrame, tree: Node, leaf_count: int, dimension: int, k: int,
                      recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of some queries lie in them."""
    some = queries.orderBy(F.xxhash64("vec_id", F.lit("calibration"))).limit(CALIBRATION_QUERIES).collect()
    if not some or leaf_count == 1:
        return leaf_count
    ids = np.array([r["vec_id"] for r in some])
    vectors = np.array([r["vector"] for r in some], dtype=float).reshape(-1, dimension)
    truth = nearest_of_all(filed, ids, vectors, k).join(filed.select("vec_id", "leaf"), "vec_id").select(
        "query_id", "leaf").collect()
    order = {int(i): {leaf: at for at, leaf in enumerate(leaves_in_order(tree, unit, leaf_count))}
             for i, unit in zip(ids, _unit(vectors), strict=True)}
    needed = np.sort([order[r["query_id"]][r["leaf"]] + 1 for r in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else leaf_count
