"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits. Every bit position carries a non-zero label of
``radius + 1`` bits, and there is one table for each non-zero vector of that
length. A table keeps the positions whose label has an odd inner product with
its vector. Fewer than ``radius + 1`` labels never span the whole space, so for
any set of up to ``radius`` differing bits some table masks all of them out:
every pair within the radius shares a key in at least one table.

Equal fingerprints are merged first. In each bucket the members are linked by
a search that visits every member once and returns one link per member, never
the pairs. Buckets of more than ``bucket_limit`` different fingerprints are not
gathered: they are linked through shared one-bit and two-bit variants, which is
exact as well and takes a fixed number of rows per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, map_texts, split_words, staged, text_bytes
from forgepulse.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_LIMIT = 20_000
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set when more than half of the shingle hashes have it; no words give zero."""
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = [digest(view[s:e], HASH_SEED) for s, e in zip(starts, ends[size - 1:].tolist(), strict=True)]
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = np.array(hashes[i:i + _BLOCK], dtype="<u8")
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int = MAX_DISTANCE) -> list[int]:
    """One 64-bit mask for each of the ``2 ** (radius + 1) - 1`` tables."""
    vectors = range(1, 2 ** (radius + 1))
    labels = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def link_members(members: np.ndarray, radius: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """``(member, root)`` links that connect the members within ``radius`` bits, directly or through others."""
    # Signed numbers would have the bits of their absolute values counted.
    rest = np.unique(members.view(np.uint64))
    linked: list[np.ndarray] = []
    roots: list[np.ndarray] = []
    while len(rest):
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                linked.append(found)
                roots.append(np.full(len(found), root))
    empty = np.zeros(0, dtype=rest.dtype)
    return np.concatenate([empty, *linked]).view(members.dtype), np.concatenate([empty, *roots]).view(members.dtype)


def _variant_links(members: DataFrame, radius: int) -> DataFrame:
    """Links inside the buckets of ``members`` (``table, key, fp``) without gathering them.

    Two fingerprints differ in at most ``radius`` bits exactly when some value
    lies within ``radius // 2`` bits of one and ``radius - radius // 2`` bits of
    the other. All members near such a value are linked to one of the closest.
    """
    close, far = radius // 2, radius - radius // 2
    masks = covering_masks(radius)
    flips: dict[int, list[list[int]]] = {}
    for table, mask in enumerate(masks):
        free = [i for i in range(BITS) if not mask >> i & 1]
        flips[table] = [[_signed(sum(1 << i for i in bits)), size]
                        for size in range(far + 1) for bits in combinations(free, size)]
    spark = members.sparkSession
    rows = [(t, flip, size) for t, pairs in flips.items() for flip, size in pairs]
    flip_table = spark.createDataFrame(rows, "table int, flip bigint, size int")
    around = members.join(F.broadcast(flip_table), "table").select(
        "table", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), "fp", "size")
    centre = around.groupBy("table", "value").agg(
        F.min(F.when(F.col("size") <= close, F.col("fp"))).alias("root"), F.count("*").alias("n"))
    return (around.join(centre.filter((F.col("n") > 1) & F.col("root").isNotNull()), ["table", "value"])
            .filter(F.col("fp") != F.col("root")).select(F.col("fp").alias("a"), F.col("root").alias("b")).distinct())


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints ``fp`` of ``prints`` within ``radius`` bits."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fp", F.explode(tables).alias("t")).select("t.table", "t.key", "fp")
    sizes = staged(keyed.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1"), "bucket-sizes")
    members = staged(keyed.join(sizes, ["table", "key"]), "bucket-members")
    gathered = members.filter(F.col("n") <= bucket_limit).groupBy("table", "key").agg(
        F.collect_list("fp").alias("fps")).select("fps")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, offsets = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()).cumsum()
            found = [link_members(part, radius) for part in np.split(values, offsets[:-1])] if len(offsets) else []
            found = [pair for pair in found if len(pair[0])]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([pair[i] for pair in found])) for i in (0, 1)], ["a", "b"])

    edges = map_batches(gathered, link, "a bigint, b bigint")
    large = members.filter(F.col("n") > bucket_limit)
    if not large.isEmpty():
        edges = edges.unionByName(_variant_links(large.select("table", "key", "fp"), radius))
    return edges


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE,
                          bucket_limit: int = BUCKET_LIMIT, row_key: Column | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links of
    at most ``radius`` differing bits, the document itself included. Null and
    blank texts have fingerprint zero and link like any other. Rows without an
    id belong to their group but never name it. With ``row_key``, a binary
    column, ``row_key`` and ``root`` follow: the latter is the same number for
    all rows of a group, also where none has an id.
    """
    carried = [] if row_key is None else [row_key.alias("row_key")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fp", *batch.schema.names[2:]])

    marked = staged(map_texts(docs.select("doc_id", text_bytes().alias("text"), *carried), measure,
                              "doc_id bigint, fp bigint" + ", row_key binary" * len(carried)), "fingerprints")
    prints = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, radius, bucket_limit))
    grouped = staged(prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")), "fingerprint-groups")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(grouped.join(names, "root").select("fp", "component_id", *["root"] * len(carried)),
                   "named-fingerprints")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        *["row_key", "root"] * len(carried))


def first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by id and text, so that ids may be missing, or name
    several texts. Of rows that repeat both, one stays.
    """
    digest = F.unhex(F.md5("text"))
    keys = ["doc_id", "row_key"]
    groups = near_duplicate_groups(docs, shingle_words, radius, row_key=digest)
    rows = staged(groups.groupBy(*keys, "root").agg(F.count("*").alias("n")), "keyed-rows")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *keys)).alias("f"))
    first = first.select(*[F.col(f"f.{k}").alias(k) for k in keys])

    def same(a: DataFrame, b: DataFrame, key: Column) -> Column:
        return a["doc_id"].eqNullSafe(b["doc_id"]) & key.eqNullSafe(b["row_key"])

    first = staged(first, "first-rows")
    later = staged(rows.join(first, same(rows, first, rows["row_key"]), "left_anti").select(*keys), "later-rows")
    kept = docs.join(later, same(docs, later, F.unhex(F.md5(docs["text"]))), "left_anti")
    repeated = rows.filter("n > 1").select(*keys)
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    match = same(docs, repeated, F.unhex(F.md5(docs["text"])))
    return kept.join(repeated, match, "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, match, "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
