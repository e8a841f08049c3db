"""The text operators applied to whole tables, each a function of ``(spark, tables_dir)``.

A tables folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import (ann_tree, decontaminate, minhash, mixing, pitman_yor, quality, simhash, suffix_repeats,
                            token_alignment, token_codes, toxicity, url_rules)
from forgepulse.llm.common import fold, read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels_of(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """``doc_id, label`` from one column of ``labels``."""
    return read_table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    held_out = fold(F.col("doc_id")) == 0
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, labels_of(spark, tables_dir, "toxic").filter(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as tokens in directly addressable files, summed up from what the files hold."""
    return token_codes.tokenised(read_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that several documents hold."""
    return suffix_repeats.repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the matching passages."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    return ann_tree.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its source's record; a fifth of the labels is held out."""
    held_out = fold(F.col("doc_id")) == 0
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, labels_of(spark, tables_dir, "quality").filter(~held_out))
    return quality.score_quality(docs, model)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model that a fifth of the documents is held out from."""
    held_out = fold(F.col("doc_id")) == 1
    docs = read_table(spark, tables_dir, "documents")
    model = pitman_yor.fit_language_model(docs.filter(~held_out))
    return pitman_yor.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint")
        .alias("train_tokens"), "base_score", "score")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are in all documents."""
    alignment = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"),
                                             *[tokenizer_path(name) for name in ALIGNED_FILES])
    return token_alignment.document_scores(alignment, token_alignment.pair_counts(alignment))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least 85% of their word shingles, directly or through others, and which to keep."""
    return minhash.near_duplicate_documents(read_table(spark, tables_dir, "documents"))
