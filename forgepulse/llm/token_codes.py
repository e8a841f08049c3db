"""Tokenised documents as directly addressable codes.

Token ids are split into byte-sized chunks. Level 0 holds the lowest chunk of
every id; a continuation bitmap marks the ids that go on, and the next level
holds the following chunk of just those. The place of an id in the next level
is its rank in the bitmap, which a directory of running counts per 512 bits
answers from one entry and at most eight words. Any token is thus read from a
few bytes at known offsets, without decoding what lies before it.

A collection is a folder of such files in ascending ``doc_id`` order and a
manifest. Tasks write files under names of their own; only files that the
manifest lists belong to the collection, so tasks that are lost or run twice
leave nothing that is read.

File layout, little-endian: the magic ``TOKDAC01``; int64 counts of documents,
tokens and levels; int64 offsets of the sections; then document ids (int64, with
a byte each that is 1 for a null id), document starts (int64, one more than
documents) and per level the chunks (uint8), the bitmap (uint64 words) and the
directory (int64).
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm.common import map_batches, map_texts, scratch_path, staged, text_bytes

MAGIC = b"TOKDAC01"
WORDS_PER_ENTRY = 8  # 64-bit words that one directory entry covers
FILE_TOKENS = 1_000_000
END_ID = 1
CACHED_WORDS = 800_000
WORDS_A_TEXT = 64
READ_TOKENS = 8_000_000  # tokens that one task reads back


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins text across blanks and marks word ends by ``</w>``.

    Words are encoded by the tokenizer itself, in batches, and remembered:
    most words of a text have been seen before. Texts are put in lower case
    first, as the tokenizer does, unless they may name a special token.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>")
                                    for i in range(self._tokenizer.get_vocab_size())])
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Words of letters alone have one word end each, so many are encoded as one text and told apart by it."""
        texts = [word.decode("utf-8", "replace") for word in words]
        plain = [i for i, text in enumerate(texts) if text.isalpha()]
        joined = [" ".join([texts[i] for i in plain[k:k + WORDS_A_TEXT]]) for k in range(0, len(plain), WORDS_A_TEXT)]
        encoded = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype="<u4")
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        others = list(range(len(texts)))
        if len(ends) == len(plain):
            body = ids.tobytes()
            self._known.update((words[i], body[a:b]) for i, a, b in zip(plain, [0, *ends[:-1]], ends, strict=True))
            others = [i for i, text in enumerate(texts) if not text.isalpha()]
        encoded = self._tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        self._known.update((words[i], np.array(e.ids, dtype="<u4").tobytes())
                           for i, e in zip(others, encoded, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        for i in range(0, len(new), 4096):
            self._learn(new[i:i + 4096])
        return [b"".join([known[word] for word in words]) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find its words remembered."""
    return WordTokenizer(path)


def pack(ids: np.ndarray, starts: np.ndarray, doc_ids: list[int | None]) -> bytes:
    """One file's bytes for token ``ids``; document i holds ``ids[starts[i]:starts[i + 1]]``."""
    sections = [np.array([i or 0 for i in doc_ids], dtype="<i8").tobytes(),
                np.array([i is None for i in doc_ids], dtype=np.uint8).tobytes(), starts.astype("<i8").tobytes()]
    rest, levels = ids.astype(np.uint32), 0
    while levels == 0 or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        words = np.zeros(-(-len(more) // 64), dtype="<u8")
        words.view(np.uint8)[:len(bits)] = bits
        counts = np.add.reduceat(np.bitwise_count(words).astype(np.int64), np.arange(0, len(words), WORDS_PER_ENTRY)
                                 ) if len(words) else np.zeros(0, dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        sections += [(rest & 0xFF).astype(np.uint8).tobytes(), words.tobytes(), directory.tobytes()]
        rest, levels = rest[more] >> 8, levels + 1
    head = 8 + 8 * (3 + len(sections) + 1)
    offsets = head + np.cumsum([0] + [len(s) for s in sections])
    return b"".join([MAGIC, np.array([len(doc_ids), len(ids), levels, *offsets], dtype="<i8").tobytes(), *sections])


class TokenFile:
    """Random and sequential reads of one file."""

    def __init__(self, file: io.RawIOBase | pa.NativeFile):
        self._file = file
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token file")
        self.documents, self.tokens, self.levels = (int(n) for n in self._numbers(8, 3))
        self._offsets = self._numbers(32, 3 + 3 * self.levels + 1)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))

    def _numbers(self, offset: int, count: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(self._read(offset, count * np.dtype(kind).itemsize), dtype=kind)

    def _section(self, number: int, kind: str) -> np.ndarray:
        start, end = self._offsets[number], self._offsets[number + 1]
        return np.frombuffer(self._read(start, end - start), dtype=kind)

    def token(self, place: int) -> int:
        """The id at ``place``, from one chunk, one directory entry and at most eight words a level."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        value = 0
        for level in range(self.levels):
            chunks, bitmap, directory = self._offsets[3 + 3 * level:6 + 3 * level]
            value |= self._read(chunks + place, 1)[0] << 8 * level
            word, bit = divmod(place, 64)
            entry = word // WORDS_PER_ENTRY
            first = entry * WORDS_PER_ENTRY
            words = self._numbers(bitmap + 8 * first, word - first + 1, "<u8")
            if not int(words[-1]) >> bit & 1:
                break
            below = int(words[-1]) & (1 << bit) - 1
            place = int(self._numbers(directory + 8 * entry, 1)[0]) + int(np.bitwise_count(words[:-1]).sum()) \
                + below.bit_count()
        return value

    def document(self, number: int) -> list[int]:
        """All ids of document ``number`` of this file."""
        start, end = self._numbers(self._offsets[2] + 8 * number, 2)
        return [self.token(i) for i in range(int(start), int(end))]

    def doc_ids(self) -> list[int | None]:
        return [None if absent else int(i)
                for i, absent in zip(self._section(0, "<i8"), self._section(1, "u1"), strict=True)]

    def starts(self) -> np.ndarray:
        return self._section(2, "<i8")

    def all_tokens(self) -> np.ndarray:
        """Every id of the file, level by level."""
        ids = np.zeros(self.tokens, dtype="<u4")
        places = np.arange(self.tokens)
        for level in range(self.levels):
            ids[places] |= self._section(3 + 3 * level, "u1").astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self._section(4 + 3 * level, "u1"), bitorder="little")[:len(places)]
            places = places[bits.astype(bool)]
        return ids


def _at(uri: str) -> tuple[pafs.FileSystem, str]:
    # Spark names S3 by the client that reads it.
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                 file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every row of ``docs`` into files below ``folder`` (a path or URI all executors share).

    Rows go in ascending ``doc_id`` order, null ids first; rows with equal ids
    follow each other by text. A null text counts as empty, and every document
    ends with ``end_id``. Returns the manifest: ``file, first_start, documents,
    tokens`` in order of ``first_start``. A file is closed after ``file_tokens``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        system, root = _at(folder)
        system.create_dir(root, recursive=True)
        part, held, ids, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def flush() -> pa.RecordBatch:
            lengths = [len(h) // 4 for h in held]
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tok"
            body = pack(np.frombuffer(b"".join(held), dtype="<u4"), np.concatenate([[0], np.cumsum(lengths)]), ids)
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(body)
            return pa.RecordBatch.from_pydict({
                "file": [name], "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "documents": [len(ids)], "tokens": [sum(lengths)]})

        for batch in batches:
            texts = tokenizer.encode(batch.column(1).to_pylist())
            for doc_id, encoded in zip(batch.column(0).to_pylist(), texts, strict=True):
                held.append(encoded + end)
                ids.append(doc_id)
                size += len(held[-1]) // 4
                if size >= file_tokens:
                    yield flush()
                    held, ids, size, number = [], [], 0, number + 1
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text"))
    ordered = ordered.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text")
    files = staged(map_texts(ordered, write, "file string, part int, number int, documents bigint, tokens bigint"),
                   "token-files")
    # One row per file of millions of tokens, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_start"), "documents",
                        "tokens")


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files that ``manifest`` lists."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _at(folder)
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_file(f"{root}/{name}") as source:
                    file = TokenFile(source)
                    starts, body = file.starts(), memoryview(file.all_tokens().tobytes())
                    sums = [zlib.crc32(body[4 * a:4 * b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids(), pa.int64()), pa.array(starts[:-1] + first),
                         pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    tokens = manifest.agg(F.sum("tokens")).first()[0] or 0
    spread = manifest.select("file", "first_start").repartition(1 + tokens // READ_TOKENS, "file")
    return map_batches(spread, read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_at(manifest: DataFrame, folder: str, places: DataFrame) -> DataFrame:
    """``place, token`` for every ``place`` of ``places`` inside the collection, read without decoding files."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _at(folder)
        for batch in batches:
            rows = sorted(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            out, name, source = [], None, None
            for file, place, first in rows:
                if file != name:
                    name, source = file, TokenFile(system.open_input_file(f"{root}/{file}"))
                out.append((place, source.token(place - first)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in (0, 1)],
                                             ["place", "token"])

    # A file lies in few cells of the size that files are closed at, which makes this an equi-join.
    cell = F.floor(F.col("place") / FILE_TOKENS)
    last = F.col("first_start") + F.col("tokens") - 1
    files = manifest.filter(F.col("tokens") > 0).withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("first_start") / FILE_TOKENS), F.floor(last / FILE_TOKENS))))
    found = places.select("place", cell.alias("cell")).join(files, "cell").filter(
        (F.col("place") >= F.col("first_start")) & (F.col("place") <= last)).select("file", "place", "first_start")
    return map_batches(found, look_up, "place bigint, token bigint")


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` to a new folder in the shared folder and read the collection back."""
    folder = scratch_path(docs.sparkSession, "tokens")
    return read_tokens(write_tokens(docs, folder, tokenizer_path, end_id), folder)
