"""Document quality from text evidence and the record of its site.

A logistic classifier reads a few measures of the text alone. Its estimates for
all documents are then summed per site and per section of a site. A site's rate
of good documents is drawn towards the global rate, and a section's towards its
site's, the more so the fewer documents there are (empirical Bayes: how strongly
is estimated from how much the groups differ). The final score corrects the
text's odds by the section's, relative to the global rate.

The classifier is fitted on at most ``EXAMPLES_PER_CLASS`` labelled rows of each
class, chosen by hash; rates cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.common import labelled_sample, map_texts, sampling_shift, staged, text_bytes
from forgepulse.llm.toxicity import fit_logistic

EXAMPLES_PER_CLASS = 8000
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_BLANKS = b" \t\n\v\f\r"
_DIGITS = b"0123456789"
MEASURES = 8


def measures(text: bytes) -> tuple[float, ...]:
    """Length, distinct and repeated words, and shares of letters, capitals, digits and marks; zeros if blank."""
    words = text.split()
    if not words:
        return (0.0,) * MEASURES
    size, count = len(text), len(words)
    letters = size - len(text.translate(None, _LETTERS))
    capitals = size - len(text.translate(None, _CAPITALS))
    marks = len(text.translate(None, _LETTERS + _BLANKS + _DIGITS))
    digits = size - len(text.translate(None, _DIGITS))
    again = sum(map(bytes.__eq__, words, words[1:]))
    # Long texts repeat common words, so distinct words are compared with a power of the length.
    return (np.log1p(count), np.log(len(set(words)) / count ** 0.9), again / count, letters / size,
            capitals / max(1, letters), digits / size, marks / size, size / count / 10)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights; None when one class had no examples."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None
    base_rate: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), self.base_rate)
        z = ((rows - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -12, 12)))


def _measured(texts: list[bytes]) -> np.ndarray:
    return np.array([measures(t) for t in texts], dtype=float).reshape(-1, MEASURES)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents (``doc_id, text``) that ``labels`` (``doc_id, label``) marks 1 (good) or 0.

    Without examples of both classes the evidence is the share of good labels.
    """
    sample, totals = labelled_sample(docs, labels, EXAMPLES_PER_CLASS, "quality")
    counted = sum(totals.values())
    base = totals.get(1, 0) / counted if counted else 0.5
    none = np.ones(MEASURES)
    if len(totals) < 2:
        return QualityModel(none, none, None, min(max(base, 0.01), 0.99))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _measured(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64())), batch.column(1)],
                                             ["x", "label"])

    rows = map_texts(sample.select("text", "label"), measure, "x array<double>, label int").collect()
    if len({r["label"] for r in rows}) < 2:
        return QualityModel(none, none, None, min(max(base, 0.01), 0.99))
    x, y = np.array([r["x"] for r in rows]).reshape(-1, MEASURES), np.array([r["label"] for r in rows], dtype=float)
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    weights = fit_logistic((x - mean) / scale, y, ridge=0.1)
    weights[0] -= sampling_shift(totals, EXAMPLES_PER_CLASS)
    return QualityModel(mean, scale, weights, base)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, rate: float) -> float:
    """Prior documents behind a group, from the spread of the group rates around ``rate``."""
    far = F.pow(F.col("good") / F.col("n") - rate, 2)
    row = groups.agg((F.sum(far * F.col("n")) / F.sum("n")).alias("spread"), F.count("*").alias("groups"),
                     F.sum("n").alias("n")).first()
    within = rate * (1 - rate)
    spread = max((row["spread"] or 0.0) - within * (row["groups"] or 0) / max(1, row["n"] or 0), within / 1e4)
    return max(1.0, within / spread - 1)


def score_quality(docs: DataFrame, model: QualityModel, site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id, evidence, site_rate, section_rate, score, keep`` for every row of ``docs``.

    ``evidence`` is the text's own probability of being good; ``keep`` is true
    from a score of 0.5. Null sites and sections are groups like others, and a
    null text counts as empty.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.probabilities(_measured(batch.column(3).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)],
                                             ["doc_id", "site", "section", "evidence"])

    judged = staged(map_texts(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(site).cast("string").alias("site"),
                    F.col(section).cast("string").alias("section"), text_bytes().alias("text")),
        judge, "doc_id bigint, site string, section string, evidence double"), "quality-evidence")
    sections = staged(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")),
                      "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sites.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    rate = min(max((total["good"] or 0.0) / (total["n"] or 1), 0.001), 0.999)
    site_prior, section_prior = _strength(sites, rate), _strength(sections, rate)
    site_rates = sites.select("site", ((F.col("good") + site_prior * rate) / (F.col("n") + site_prior))
                              .alias("site_rate"))
    rates = staged(sections.alias("a").join(site_rates.alias("b"), F.col("a.site").eqNullSafe(F.col("b.site"))).select(
        "a.site", "a.section", "site_rate",
        ((F.col("good") + section_prior * F.col("site_rate")) / (F.col("n") + section_prior)).alias("section_rate")),
        "section-rates")
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("section_rate")) - float(np.log(rate / (1 - rate)))
    score = 1 / (1 + F.exp(-odds))
    return judged.alias("d").join(rates.alias("r"), F.col("d.site").eqNullSafe(F.col("r.site"))
                                  & F.col("d.section").eqNullSafe(F.col("r.section"))).select(
        "doc_id", "evidence", "site_rate", "section_rate", score.alias("score"), (score >= 0.5).alias("keep"))
