"""Alignment of two tokenizers over a corpus by inverted pair bitmaps.

A pair is a token of the first tokenizer and one of the second that cover some
of the same text. Documents are dealt into blocks and numbered within them. For
each block, a pair's posting is a compressed bitmap of the documents that hold
it: the 64-bit words that are not zero, with their places. How often a document
holds the pair is kept in planes, one bitmap for every bit of that number less one.

Or-merging and counting the bits of all postings gives the number of documents
and of links of every pair. These counts go back to the postings, which then
return each document's scores. A pair has at most one posting a block, so that
even a pair that every document holds is spread over as many rows as there are blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, map_texts, staged, text_bytes
from forgepulse.llm.token_pairs import LINK, token_pairs

BLOCK_DOCUMENTS = 1 << 16
BLOCK_ENTRIES = 3_000_000  # documents of all postings that one task holds at a time
PLACES = 1 << 10  # 64-bit words that a block's bitmap can have
ROWS_AT_ONCE = 20_000
_DOCUMENT = [("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
             ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_POSTING = [("pair", pa.int64()), ("at", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64())),
            ("plane_at", pa.list_(pa.int32())), ("plane_bits", pa.list_(pa.int64()))]
_STORED = pa.schema([("block", pa.int64()), *_DOCUMENT, *_POSTING])
_DDL = ("block bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, pair bigint, at array<int>, bits array<bigint>, plane_at array<int>, "
        "plane_bits array<bigint>")


@dataclass(frozen=True)
class Alignment:
    """``documents``: one row per row of the corpus. ``postings``: one row per pair and block.

    The pair of tokens a and b has the number ``a * second_size + b``.
    """

    documents: DataFrame
    postings: DataFrame
    second_size: int


def _batch(block: int, columns: dict[str, pa.Array | np.ndarray | list]) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, block)) if f.name == "block" else pa.array(columns[f.name], f.type)
         if f.name in columns else pa.nulls(rows, f.type) for f in _STORED], schema=_STORED)


def _bitmaps(pairs: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Non-zero words and their places for each row of ``pairs``; bit ``places`` is set in row ``rows``, both sorted."""
    keys = rows << 40 | places >> 6
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    bits = np.left_shift(np.uint64(1), (places & 63).astype(np.uint64))
    words = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
    offsets = pa.array(np.searchsorted(keys[starts] >> 40, np.arange(len(pairs) + 1)).astype(np.int32))
    at = (keys[starts] & (1 << 40) - 1).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(at)), pa.ListArray.from_arrays(offsets,
                                                                                     pa.array(words.view(np.int64)))


def postings_of(pairs: np.ndarray, places: np.ndarray, times: np.ndarray) -> Iterator[dict[str, object]]:
    """Posting columns of one block, a slice at a time; document ``places[i]`` holds ``pairs[i]`` ``times[i]`` times."""
    order = np.lexsort((places, pairs))
    pairs, places, more = pairs[order], places[order].astype(np.int64), times[order] - 1
    names, starts = np.unique(pairs, return_index=True)
    starts = np.append(starts, len(pairs))
    for i in range(0, len(names), ROWS_AT_ONCE):
        part = names[i:i + ROWS_AT_ONCE]
        inside = slice(starts[i], starts[i + len(part)])
        rows = np.searchsorted(part, pairs[inside])
        at, bits = _bitmaps(part, rows, places[inside])
        planes = int(more[inside].max()).bit_length()
        row, place = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for plane in range(planes):
            held = (more[inside] >> plane & 1).astype(bool)
            row.append(rows[held])
            place.append(places[inside][held] + plane * 64 * PLACES)
        row, place = np.concatenate(row), np.concatenate(place)
        by_row = np.lexsort((place, row))
        plane_at, plane_bits = _bitmaps(part, row[by_row], place[by_row])
        yield {"pair": part, "at": at, "bits": bits, "plane_at": plane_at, "plane_bits": plane_bits}


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> Alignment:
    """Encode every whole text of ``docs`` (``doc_id, text``) with both tokenizers and index the pairs.

    ``first_path`` names a byte-level tokenizer, ``second_path`` a sentence-piece
    model. Byte offsets at which tokens of both end cut a text into groups; two
    tokens of one group are linked. Null and empty texts, and texts that a
    tokenizer does not give back byte by byte, have no tokens: their counts are 0
    and ``groups_sha256`` is empty. Repeated rows count each; other columns are ignored.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_pairs(first_path, second_path)
        block, place, entries = TaskContext.get().partitionId() << 24, 0, 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if entries:
                for columns in postings_of(*(np.concatenate(part) for part in zip(*held, strict=True))):
                    yield _batch(block, columns)

        for batch in batches:
            if place + batch.num_rows > BLOCK_DOCUMENTS or entries > BLOCK_ENTRIES:
                yield from flush()
                held, block, place, entries = [], block + 1, 0, 0
            texts = aligner.align([t.decode("utf-8", "replace") for t in batch.column(1).to_pylist()])
            sizes = np.zeros((len(texts), 4), dtype=np.int64)
            links = [np.frombuffer(t.links, dtype=LINK) if t else np.zeros(0, dtype=LINK) for t in texts]
            for i, text in enumerate(texts):
                if text:
                    sizes[i, :3] = np.frombuffer(text.sizes, dtype="<u4").reshape(-1, 3).sum(axis=0)
                    sizes[i, 3] = links[i]["times"].sum()
            number = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(part) for part in links])
            every = np.concatenate([*links, np.zeros(0, dtype=LINK)])
            keys = every["pair"].astype(np.uint64) << np.uint64(16) | number
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=np.uint64(2 ** 64 - 1)))
            if len(starts):
                distinct = keys[order][starts]
                times = np.add.reduceat(every["times"][order].astype(np.int64), starts)
                held.append(((distinct >> np.uint64(16)).astype(np.uint32),
                             (distinct & np.uint64(0xFFFF)).astype(np.uint16) + np.uint16(place),
                             times.astype(np.int32)))
                entries += len(distinct)
            yield _batch(block, {
                "place": np.arange(place, place + len(texts)), "doc_id": batch.column(0), "n_a": sizes[:, 0],
                "n_b": sizes[:, 1], "n_groups": sizes[:, 2], "n_links": sizes[:, 3],
                "groups_sha256": [hashlib.sha256(t.groups[:-1]).hexdigest() if t else "" for t in texts]})
            place += len(texts)
        yield from flush()

    second_size = token_pairs(first_path, second_path).second_size
    rows = staged(map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")),
                            index, _DDL), "token-pairs")
    return Alignment(rows.filter(F.col("place").isNotNull()).select("block", *[name for name, _ in _DOCUMENT]),
                     rows.filter(F.col("pair").isNotNull()).select("block", *[name for name, _ in _POSTING]),
                     second_size)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, n: total + n)


def pair_counts(alignment: Alignment) -> DataFrame:
    """``a, b, pair, documents, links`` of every pair: how many documents hold it, and how often all of them do."""
    documents = _total(F.transform("bits", lambda word: F.bit_count(word).cast("bigint")))
    more = _total(F.zip_with("plane_bits", "plane_at", lambda word, at: (
        F.bit_count(word) * F.pow(F.lit(2), F.floor(at / PLACES))).cast("bigint")))
    found = alignment.postings.select("pair", documents.alias("documents"), (documents + more).alias("links"))
    size = F.lit(alignment.second_size)
    return found.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")).select(
        F.floor(F.col("pair") / size).alias("a"), (F.col("pair") % size).alias("b"), "pair", "documents", "links")


def _set_bits(at: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word number, place)`` of every set bit."""
    bits = np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little")
    found = np.flatnonzero(bits)
    word = found >> 6
    return word, at[word].astype(np.int64) * 64 + (found & 63)


def document_scores(alignment: Alignment, counts: DataFrame) -> DataFrame:
    """The documents with ``n_best`` and ``count_sum`` from the counts of their links' pairs.

    ``count_sum`` adds up the pair's ``documents`` over all links of a document.
    ``n_best`` counts the links whose pair has the most documents of all pairs of its first token, ties included.
    """
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = staged(counts.join(best, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias(
        "best")), "pair-ratings")
    scored = alignment.postings.join(rated, "pair").select(
        "block", "at", "bits", "plane_at", "plane_bits", "documents", "best").repartition("block")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, totals = None, np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64)

        def result() -> pa.RecordBatch:
            places = np.flatnonzero(totals[1])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), block)), pa.array(places.astype(np.int32)), pa.array(totals[0][places]),
                 pa.array(totals[1][places])], ["block", "place", "n_best", "count_sum"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                if blocks[start] != block:
                    if block is not None:
                        yield result()
                    block = blocks[start]
                    totals[:] = 0
                part = batch.slice(start, end - start)
                documents, best = part.column(5).to_numpy(), part.column(6).to_numpy(zero_copy_only=False)
                for at, words in ((1, 2), (3, 4)):
                    rows = np.repeat(np.arange(len(part)), pa.compute.list_value_length(part.column(at)).to_numpy())
                    word, place = _set_bits(part.column(at).flatten().to_numpy(), part.column(words).flatten().to_numpy())
                    row, plane = rows[word], place // (64 * PLACES)
                    times = np.left_shift(1, plane)
                    place -= plane * 64 * PLACES
                    np.add.at(totals[0], place, times * best[row])
                    np.add.at(totals[1], place, times * documents[row])
        if block is not None:
            yield result()

    scores = map_batches(scored.sortWithinPartitions("block"), add_up,
                         "block bigint, place int, n_best bigint, count_sum bigint")
    return alignment.documents.join(scores, ["block", "place"], "left").select(
        *[name for name, _ in _DOCUMENT[1:6]], F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
