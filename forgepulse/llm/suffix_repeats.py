"""Passages that repeat across documents, from a sparse suffix array.

Only suffixes at minimiser positions are kept: in every stretch of ``REACH``
word positions the one whose next few words hash lowest. Equal text selects
equal positions, so two copies of a passage of ``MIN_WORDS`` words share a
suffix that starts within its first ``REACH`` words. The suffixes are sorted by
their head, the words that such a passage must still share from there, and
neighbours are compared. Suffixes without an equal neighbour are unique text
and go, which is nearly all of it.

The rest are extended left and right: every stretch of ``MIN_WORDS`` words
around a kept suffix is compared, by hash, with those of all other documents,
not only of the neighbour, so the result does not depend on how ties sort. The
stretches found join up to the longest passages.

Words are hashed once, and stretches take their hash from running sums. Sorting
is by range of head, document and place, so a passage that a third of all
documents hold is spread over many tasks; later steps are combined sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, map_texts, split_words, staged, text_bytes

MIN_WORDS = 50
REACH = 32
HEAD_WORDS = MIN_WORDS - REACH + 1
GRAM_WORDS = 8  # words that decide which position is a minimiser
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class RunningHashes:
    """Hashes of word stretches of one text, equal for equal words wherever they stand."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, 2 * len(self._powers))
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, words: list[bytes]) -> np.ndarray:
        self._grow(len(words) + 1)
        codes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * self._powers[:len(words)])])

    def stretches(self, sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        value = (sums[starts + size] - sums[starts]) * self._inverses[starts]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def minimisers(hashes: RunningHashes, sums: np.ndarray) -> np.ndarray:
    """For every start of a full stretch of ``MIN_WORDS`` words, the position of its minimiser."""
    starts = np.arange(len(sums) - MIN_WORDS)
    grams = hashes.stretches(sums, np.arange(len(starts) + REACH - 1), GRAM_WORDS)
    return starts + np.lib.stride_tricks.sliding_window_view(grams, REACH).argmin(axis=1)


def _suffixes(texts: DataFrame) -> DataFrame:
    """``head, doc_id, place`` of every kept suffix."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunningHashes()
        for batch in batches:
            heads, ids, places = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = split_words(text)
                if len(words) >= MIN_WORDS:
                    sums = hashes.sums(words)
                    at = np.unique(minimisers(hashes, sums))
                    heads.append(hashes.stretches(sums, at, HEAD_WORDS))
                    ids.append(np.full(len(at), doc_id, dtype=np.int64))
                    places.append(at)
            if heads:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["head", "doc_id", "place"])

    return map_texts(texts, keep, "head bigint, doc_id bigint, place int")


def _with_equal_neighbour(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes and keep those whose head equals a neighbour's.

    The first and last of each sorted part have a neighbour in another part and
    are kept as well; extending them settles whether they repeat.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the last row, until its right neighbour is known
        left: int | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            heads = rows.column(0).to_numpy()
            same = heads[1:] == heads[:-1]
            keep = np.concatenate([[left is None or heads[0] == left], same]) | np.concatenate([same, [False]])
            yield rows.slice(0, len(heads) - 1).filter(pa.array(keep[:-1])).select([1, 2])
            held = rows.slice(len(heads) - 1)
            left = int(heads[-2]) if len(heads) > 1 else left
        if held is not None:
            yield held.select([1, 2])

    ordered = suffixes.repartitionByRange("head", "doc_id", "place").sortWithinPartitions("head", "doc_id", "place")
    return map_batches(ordered, compare, "doc_id bigint, place int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, end_word, first_doc_id`` of every passage that another document holds too.

    Passages are the longest runs of words that consist of repeated stretches
    of ``MIN_WORDS`` words; ``end_word`` is exclusive. ``first_doc_id`` is the
    smallest id that holds a part of the passage. Words are split at blanks and
    compared without regard to A-Z case. Shorter and null texts have none, nor
    do rows without an id; rows with equal ids count as one document.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                            text_bytes().alias("text"))
    suffixes = staged(_suffixes(texts), "suffixes")
    places = staged(_with_equal_neighbour(suffixes).groupBy("doc_id").agg(F.collect_set("place").alias("places")),
                    "repeated-suffixes")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunningHashes()
        for batch in batches:
            stretches, ids, starts = [], [], []
            for doc_id, text, kept in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                if len(words) >= MIN_WORDS:
                    sums = hashes.sums(words)
                    at = np.nonzero(np.isin(minimisers(hashes, sums), kept))[0]
                    stretches.append(hashes.stretches(sums, at, MIN_WORDS))
                    ids.append(np.full(len(at), doc_id, dtype=np.int64))
                    starts.append(at)
            if stretches:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(stretches).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(starts).astype(np.int32))], ["stretch", "doc_id", "start"])

    around = staged(map_texts(texts.join(places, "doc_id").select("doc_id", "text", "places"), extend,
                                "stretch bigint, doc_id bigint, start int"), "stretches")
    shared = around.groupBy("stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter(
        F.col("first") < F.col("last")).select("stretch", "first")
    found = around.join(shared, "stretch").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "first"))).alias("found"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for doc_id, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                starts = found.values.field(0).to_numpy()
                first = found.values.field(1).to_numpy()
                begins = np.concatenate([[0], np.nonzero(np.diff(starts) > MIN_WORDS)[0] + 1])
                ends = np.concatenate([begins[1:], [len(starts)]]) - 1
                for column, values in zip(out, (np.full(len(begins), doc_id), starts[begins], starts[ends] + MIN_WORDS,
                                                np.minimum.reduceat(first, begins)), strict=True):
                    column.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), k) for c, k in zip(out, (pa.int64(), pa.int32(), pa.int32(),
                                                                          pa.int64()), strict=True)],
                    ["doc_id", "start_word", "end_word", "first_doc_id"])

    return map_batches(found, join_up, "doc_id bigint, start_word int, end_word int, first_doc_id bigint")
