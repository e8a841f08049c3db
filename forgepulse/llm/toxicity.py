"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every window of a document is compressed with both. A window that the toxic
dictionary shortens more than the ordinary one gains bytes; a logistic curve,
calibrated on the labelled documents, turns a document's gains into a score
from 0 to 1.

Two measures keep the byte counts comparable on windows this short:

* Every window is followed by one fixed passage that both dictionaries hold.
  Each frame therefore has a match, and the fixed costs cancel.
* Dictionaries are used as plain content, without their own entropy tables,
  so lengths differ only by what was matched.

The dictionaries and the calibration come from a bounded sample of labelled
rows (``EXAMPLES_PER_CLASS`` rows of each class, chosen by hash of the id).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import labelled_sample, map_texts, sampling_shift, split_words, text_bytes

EXAMPLES_PER_CLASS = 8000
TOXIC_DICTIONARY_BYTES = 4096
ORDINARY_DICTIONARY_BYTES = 65536
WINDOW_BYTES = 48  # longer words are cut into windows of this size
CACHED_WINDOWS = 300_000
SOME_BYTES = 3  # smaller gains are mostly chance matches
FEATURES = ("peak", "some", "many", "length")
# The fixed closing passage: 64 different byte values in a scattered order.
CLOSING = bytes(128 + (37 * i) % 64 * 2 for i in range(64))
# A word is typical of toxic text when toxic documents hold it so many times more often than ordinary ones.
MIN_LIFT = 20.0
MIN_DOCUMENT_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; ``weights`` is None when one class had no examples."""

    toxic: bytes
    ordinary: bytes
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...] | None
    base_rate: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(features), self.base_rate)
        x = (features - np.array(self.mean)) / np.array(self.scale)
        z = x @ np.array(self.weights[1:]) + self.weights[0]
        return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _windows(text: bytes) -> Iterator[bytes]:
    for word in split_words(text):
        if len(word) <= WINDOW_BYTES:
            yield word
        else:
            for i in range(0, len(word), WINDOW_BYTES):
                yield word[i:i + WINDOW_BYTES]


def train_content(samples: list[bytes], size: int) -> bytes:
    """Content of a zstandard dictionary trained on ``samples``; few samples are used as they are."""
    try:
        content = zstandard.train_dictionary(size, samples, d=6, k=16, f=18).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(samples)
    return content[-size:] + CLOSING


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=1 << 17, dict_size=len(content), min_match=5, write_content_size=False,
        write_checksum=False, write_dict_id=False)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


class GainMeter:
    """Bytes that the toxic dictionary saves over the ordinary one, per window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic = _compressor(toxic)
        self._ordinary = _compressor(ordinary)
        self._known: dict[bytes, int] = {}

    def gain(self, window: bytes) -> int:
        known = self._known.get(window)
        if known is None:
            framed = b" " + window + b" " + CLOSING
            known = len(self._ordinary.compress(framed)) - len(self._toxic.compress(framed))
            if len(self._known) >= CACHED_WINDOWS:
                self._known.clear()
            self._known[window] = known
        return known

    def features(self, text: bytes) -> tuple[float, ...]:
        """Largest gain, windows that gain some and many bytes, and length."""
        gains = [self.gain(w) for w in _windows(text)]
        some = [g for g in gains if g >= SOME_BYTES]
        many = sum(g > SOME_BYTES for g in some)
        return float(max(gains, default=0)), math.log1p(len(some)), math.log1p(many), math.log1p(len(gains))


def _measure(texts: list[bytes | None], meter: GainMeter | None) -> np.ndarray:
    """One row of features per text; a null text counts as empty."""
    rows = [meter.features(t or b"") if meter else (0.0,) * len(FEATURES) for t in texts]
    return np.array(rows, dtype=float).reshape(-1, len(FEATURES))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton steps for a ridge-regularised logistic regression with an intercept."""
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(a.shape[1])
    penalty = np.diag([1e-6] + [ridge] * x.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + penalty
        step = np.linalg.solve(hessian, a.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionaries(examples: DataFrame) -> tuple[bytes, bytes] | None:
    """Dictionary contents from ``examples`` (``id, words, label``), or None when a class is missing."""
    totals = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return None
    seen = examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    lift = (F.col("toxic") / totals[1]) / ((F.col("ordinary") + 0.5) / totals[0])
    enough = max(2, math.ceil(MIN_DOCUMENT_SHARE * totals[1]))
    typical = (seen.filter((F.col("toxic") >= enough) & (lift > min(MIN_LIFT, totals[0] / enough)))
               .orderBy(F.desc("toxic"), "word").limit(4000).collect())
    usual = (seen.filter(F.col("ordinary") > 0).orderBy(F.desc("ordinary"), "word").limit(40_000).collect())
    # Each word counts as often as documents hold it, up to a few hundred, in a scattered but fixed order.
    toxic = [b" " + bytes(r["word"]) + b" " for r in typical for _ in range(min(r["toxic"], 300))]
    ordinary = [b" " + bytes(r["word"]) + b" " for r in usual for _ in range(min(r["ordinary"], 12))]
    order = np.random.default_rng(7)
    toxic = [toxic[i] for i in order.permutation(len(toxic))]
    ordinary = [ordinary[i] for i in order.permutation(len(ordinary))]
    grouped = [[b"".join(words[i:i + 8]) for i in range(0, len(words), 8)] for words in (toxic, ordinary)]
    return (train_content(grouped[0], TOXIC_DICTIONARY_BYTES), train_content(grouped[1], ORDINARY_DICTIONARY_BYTES))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents (``doc_id, text``) that ``labels`` (``doc_id, label``) marks 1 or 0.

    Without examples of both classes every score is the share of toxic labels
    (0 without any).
    """
    sample, totals = labelled_sample(docs, labels, EXAMPLES_PER_CLASS, "toxicity")
    counted = sum(totals.values())
    base = totals.get(1, 0) / counted if counted else 0.0

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(set(_windows(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.list_(pa.binary())), batch.column(2)], ["id", "words", "label"])

    words = map_texts(sample, distinct_words, "id bigint, words array<binary>, label int")
    contents = _dictionaries(words)
    if contents is None:
        none = (0.0,) * len(FEATURES)
        return ToxicityModel(b"", b"", none, none, None, base)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = GainMeter(*contents)
        for batch in batches:
            rows = _measure(batch.column(0).to_pylist(), meter)
            yield pa.RecordBatch.from_arrays([*(pa.array(column) for column in rows.T), batch.column(1)],
                                             [*FEATURES, "label"])

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    table = np.array(map_texts(sample.select("text", "label"), measure, schema).collect(), dtype=float)
    x, y = table[:, :-1], table[:, -1]
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    weights = fit_logistic((x - mean) / scale, y, ridge=0.1)
    weights[0] -= sampling_shift(totals, EXAMPLES_PER_CLASS)
    return ToxicityModel(*contents, tuple(mean.tolist()), tuple(scale.tolist()), tuple(weights.tolist()), base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; null texts count as empty, repeated rows stay."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = GainMeter(model.toxic, model.ordinary) if model.weights else None
        for batch in batches:
            scores = model.scores(_measure(batch.column(1).to_pylist(), meter))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return map_texts(docs.select("doc_id", text_bytes().alias("text")), score,
                       "doc_id bigint, score double, predicted int")


def reject_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` whose text scores below 0.5, with all their columns."""
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = GainMeter(model.toxic, model.ordinary) if model.weights else None
        for batch in batches:
            scores = model.scores(_measure(batch.column(text_at).cast(pa.binary()).to_pylist(), meter))
            yield batch.filter(pa.array(scores < 0.5))

    return map_texts(docs, keep, docs.schema)
