"""From raw documents to training tokens in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` that returns the
documents it keeps; the last returns one row per tokenised document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm import decontaminate, mixing, queries, simhash, token_codes, toxicity
from forgepulse.llm.common import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not read as toxic, judged by what the labelled ones teach."""
    model = toxicity.fit_toxicity(docs, queries.labels_of(spark, tables_dir, "toxic"))
    return toxicity.reject_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, one row per document: its id, place, length and checksum."""
    return token_codes.tokenised(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
