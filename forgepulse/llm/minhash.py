"""Near-duplicate documents by MinHash signatures of their word shingles.

Documents with the same set of shingles count as one. One hash per shingle fills
the bins of a signature, and empty bins take their value from others
(``minhash_signature``). Signatures are cut into bands; sets that agree in a band
share a bucket. Each bucket is a star: its members are tied to its first member
only, so a bucket gives as many candidate edges as members.

All members of a bucket meet again at its centre, with their whole texts. There a
search visits each of them once and returns the links on full sets that connect
them. Centres with more shingles than a task should hold are cut into slices, and
each two slices meet in a task of their own, so that no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, map_texts, staged, text_bytes
from forgepulse.llm.components import connected_components
from forgepulse.llm.minhash_signature import BINS, band_keys, shingle_hashes, signature

SHINGLE_WORDS = 3
PERCENT = 85
SLICE_SHINGLES = 1_000_000


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that share ``percent`` of their union or more, enough to connect all such pairs."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(flat), dtype=bool)
    rest, links = np.arange(1, len(sets)), []
    frontier = [0]
    held, starts = flat, np.cumsum(sizes) - sizes
    where = np.arange(len(sets))  # the sets that ``held`` covers
    while len(rest):
        if not frontier:
            frontier, rest = [int(rest[0])], rest[1:]
            continue
        if len(rest) < len(where) / 2:
            where = rest
            held = np.concatenate([own[i] for i in where])
            starts = np.cumsum(sizes[where]) - sizes[where]
        at = frontier.pop()
        marked[own[at]] = True
        shared = np.add.reduceat(marked[held], starts, dtype=np.int64)[np.searchsorted(where, rest)]
        marked[own[at]] = False
        near = 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)
        found, rest = rest[near].tolist(), rest[~near]
        links += [(at, other) for other in found]
        frontier += found
    return links


def _signed_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text, shingle_words) for text in batch.column(1).to_pylist()]
            signatures = np.array([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets]).reshape(-1, BINS)
            keys = band_keys(signatures).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)),
                                             pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()), bands],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return staged(map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")),
                            measure, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"),
                  "signed-sets")


def _stars(nodes: DataFrame) -> DataFrame:
    """``centre, node``: each node with the first node of its buckets; centres come with themselves."""
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    return staged(keyed.join(centres.drop("n"), "key").select("centre", "node").distinct(), "stars")


def _texts(docs: DataFrame, nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """``node, text`` of one document for each node of ``stars``."""
    wanted = nodes.join(stars.select("node").distinct(), "node").select("node", "first_id", "set_key")
    known = wanted.filter(F.col("first_id").isNotNull())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("first_id"), text_bytes().alias("text"))
    return known.join(texts, "first_id").select("node", "set_key", "text")


def near_duplicate_links(docs: DataFrame, nodes: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         percent: int = PERCENT, slice_shingles: int = SLICE_SHINGLES) -> DataFrame:
    """Links ``a, b`` between ``nodes`` that connect all whose sets share ``percent`` of their union."""
    stars = _stars(nodes)
    sized = stars.join(nodes.select("node", "n_shingles"), "node")
    slices = sized.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / slice_shingles).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    meetings = stars.join(slices, "centre").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "centre", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    met = meetings.join(_texts(docs, nodes, stars), "node").select("centre", "low", "high", "node", "set_key", "text")
    place = ["centre", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, {}

        def links() -> pa.RecordBatch:
            names = list(members)
            found = link_sets(list(members.values()), percent) if len(members) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[pair[i]] for pair in found], pa.int64())
                                               for i in (0, 1)], ["a", "b"])

        for batch in batches:
            for *key, node, set_key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != group:
                    yield links()
                    group, members = key, {}
                if node not in members:
                    hashes = shingle_hashes(text, shingle_words)
                    # Another row may have the same id and another text.
                    if xxhash.xxh3_128_digest(hashes.tobytes()) == set_key:
                        members[node] = hashes
        yield links()

    return map_texts(met.repartition(*place).sortWithinPartitions(*place), link, "a bigint, b bigint")


def near_duplicate_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                             slice_shingles: int = SLICE_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of distinct shingles share ``percent`` of
    their union; ``component_id`` is the least ``doc_id`` that links lead to, and the
    document that has it is ``kept``. A text of fewer words than a shingle is one
    shingle. Null and blank texts have no shingles and are linked with nothing.
    Repeated rows are linked with each other. Rows without an id belong to the
    component of rows with the same shingles, never name one and are never ``kept``.
    """
    signed = _signed_sets(docs, shingle_words)
    nodes = staged(signed.filter(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    roots = connected_components(near_duplicate_links(docs, nodes, shingle_words, percent, slice_shingles))
    grouped = staged(nodes.select("node", "set_key", "first_id").join(roots, "node", "left").select(
        "set_key", "first_id", F.coalesce("root", "node").alias("root")), "set-groups")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(grouped.join(names, "root").select("set_key", "component_id"), "named-sets")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
