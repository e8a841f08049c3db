"""Documents that hold benchmark items, by greedy string tiling.

Seeds are runs of ``SEED_WORDS`` words. Running Karp-Rabin hashes find the seeds
of a document that may occur in the benchmark: a bitmap of fixed size lets the
rest go before any shuffle, and an equi-join on the words of the seed settles
it. For each document and item the longest match that overlaps no earlier one
is marked, again and again, until none of at least ``SEED_WORDS`` words is left.
The tiles may stand in any order, so reordered passages are caught. A document
is contaminated when the tiles cover enough of an item.

Matches grow from seeds that follow each other in both, so tiling needs the
seeds of the text and of the item only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, map_texts, staged

SEED_WORDS = 5
MIN_COVERAGE = 0.8
BITMAP_BITS = 1 << 24
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Letters and digits in lower case; punctuation does not matter."""
    return _WORD.findall(text.lower()) if text else []


def running_hashes(words: list[str], size: int = SEED_WORDS) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    value = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        value = value * _BASE + codes[i:i + len(value)]
    return value ^ (value >> np.uint64(29))


def tile(places: np.ndarray, codes: np.ndarray, item: np.ndarray,
         seed_words: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(text place, item place, words)`` that overlap neither in the text nor in the item.

    The text has the seed ``codes`` at its ascending ``places``, the item one code at each place. Of equally
    long matches the first in the text, then in the item, is marked. Memory grows with the sum of both
    lengths, also where one word repeats throughout.
    """
    follows = np.concatenate([[False], np.diff(places) == 1])[:len(places)]
    open_text, open_item = np.ones(len(places), dtype=bool), np.isin(item, codes)
    item_places = np.arange(len(item))
    tiles: list[tuple[int, int, int]] = []
    while open_text.any():
        found = []
        run = np.zeros(len(places), dtype=np.int64)
        for at, code in enumerate(item):
            if not open_item[at]:
                run[:] = 0
                continue
            # A match that ended one word earlier in both grows by one word.
            run = np.where((codes == code) & open_text, 1 + np.where(follows, np.roll(run, 1), 0), 0)
            end = int(run.argmax())
            if run[end]:
                found.append((-int(run[end]), int(places[end] - run[end] + 1), at - int(run[end]) + 1))
        if not found:
            break
        seeds, place, item_place = min(found)
        size = seed_words - 1 - seeds
        tiles.append((place, item_place, size))
        open_text &= (places <= place - seed_words) | (places >= place + size)
        open_item &= (item_places <= item_place - seed_words) | (item_places >= item_place + size)
    return tiles


def _seeds(rows: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``key, part, words, place, seed`` of the runs of ``rows`` (``key, text``) that ``bitmap`` lets through.

    ``part`` is a hash of the text and tells texts with equal keys apart.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: list[int] = []
            parts: list[int] = []
            sizes: list[int] = []
            places: list[int] = []
            seeds: list[str] = []
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                part = xxhash.xxh64_intdigest(text or "") >> 1
                slots = running_hashes(words) % np.uint64(BITMAP_BITS)
                hits = np.arange(len(slots)) if bitmap is None else np.nonzero(
                    bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))[0]
                for at in hits.tolist():
                    ids.append(row_id)
                    parts.append(part)
                    sizes.append(len(words))
                    places.append(at)
                    seeds.append(" ".join(words[at:at + SEED_WORDS]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(places, pa.int32()), pa.array(seeds, pa.string())], [key, "part", "words", "place", "seed"])

    return map_texts(rows, find, f"{key} bigint, part bigint, words int, place int, seed string")


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """A bit for the hash of every seed of ``items`` (``item_id, text``), in a fixed number of words."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [running_hashes(words_of(text)) % np.uint64(BITMAP_BITS) for text in batch.column(1).to_pylist()]
            slots = np.unique(np.concatenate([*slots, np.zeros(0, dtype=np.uint64)])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])

    slots = map_batches(items, mark, "slot bigint")
    rows = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot").bitwiseAND(63).cast("int")))
        .alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.uint64)
    for row in rows:
        bitmap[row["word"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
    return bitmap


def contaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every document and item it covers to at least ``min_coverage``.

    ``tiles`` are structs of ``text_place, item_place, words``. Items of fewer
    than ``SEED_WORDS`` words are too short to tell and match nothing, as do
    null texts. Of several texts with the same id the one that covers most counts.
    """
    items = staged(items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("bigint").alias("item_id"), "text"), "benchmark-items")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    hits = staged(_seeds(texts, "doc_id", seed_bitmap(items)), "seed-hits")
    wanted = staged(_seeds(items, "item_id").withColumnRenamed("part", "item_part"), "benchmark-seeds")

    # Seeds are gathered once for each place in the text, not for each pair of places.
    code = F.xxhash64("seed")
    text, item = ["doc_id", "part"], ["item_id", "item_part"]
    met = hits.join(wanted.select("seed", *item, F.col("words").alias("item_words")).distinct(), "seed")
    gathered = met.groupBy(*text, *item).agg(
        F.max("item_words").alias("item_words"), F.array_sort(F.collect_set(F.struct("place", code.alias("code"))))
        .alias("seeds"))
    # Items that cannot reach the coverage go before they are compared.
    gathered = gathered.filter(F.size("seeds") + SEED_WORDS - 1 >= F.col("item_words") * min_coverage / SEED_WORDS)
    whole = wanted.groupBy(*item).agg(F.array_sort(F.collect_set(F.struct("place", code.alias("code")))).alias("item"))
    pairs = gathered.join(whole, item).select("doc_id", "item_id", "item_words", "seeds", "item")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc_id, item_id, size = (batch.column(c)[i].as_py() for c in range(3))
                (places, codes), (_, sought) = ([part.to_numpy() for part in batch.column(c)[i].values.flatten()]
                                                for c in (3, 4))
                tiles = tile(places, codes, sought)
                share = sum(t[2] for t in tiles) / size
                if share >= min_coverage:
                    rows.append({"doc_id": doc_id, "item_id": item_id, "coverage": share, "tiles": [
                        {"text_place": a, "item_place": b, "words": n} for a, b, n in tiles]})
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)

    covered = map_batches(pairs, cover, "doc_id bigint, item_id bigint, coverage double, "
                          "tiles array<struct<text_place: int, item_place: int, words: int>>")
    best = covered.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "tiles")).alias("best"))
    return best.select("doc_id", "item_id", "best.coverage", "best.tiles")


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("text_place", pa.int32()), ("item_place", pa.int32()), ("words", pa.int32())])))])


def without_benchmark(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Rows of ``docs`` whose text covers no item, whatever their ids."""
    texts = docs.filter(F.col("text").isNotNull()).select(F.xxhash64("text").alias("doc_id"), "text")
    found = contaminated(texts, items, min_coverage).select(F.col("doc_id").alias("text_hash")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti").select(*docs.columns)
