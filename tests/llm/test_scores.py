"""Toxicity, quality and language-model scores on small rows made up for the tests."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forgepulse.llm import common, pitman_yor, quality, toxicity

SYLLABLES = ["ran", "tel", "mo", "vis", "ker", "lum", "pa", "dro", "sen", "ti"]
HARSH = ["blorgface", "snarkwit", "grubhead"]  # invented insults


def prose(rng, words=60):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def talk(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        toxic = int(i % 4 == 0)
        words = prose(rng).split()
        for place in rng.integers(0, 60, 3 * toxic):
            words[place] = str(rng.choice(HARSH))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int").cache()


def test_toxicity_on_documents_it_has_not_seen(talk):
    model = toxicity.fit_toxicity(talk, talk.filter("doc_id < 200").select("doc_id", "label"))
    rows = toxicity.score_toxicity(talk.filter("doc_id >= 200"), model).join(talk, "doc_id").collect()
    assert len(rows) == 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95


def test_toxicity_of_odd_rows(spark, talk):
    model = toxicity.fit_toxicity(talk, talk.select("doc_id", "label"))
    odd = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", "b"), (3, "grubhead " * 50_000, None),
                                 (4, "x" * 200_000, None)], "doc_id bigint, text string, score string")
    scores = toxicity.score_toxicity(odd, model)
    assert scores.count() == 5 and scores.filter("score is null or isnan(score)").isEmpty()
    kept = toxicity.reject_toxic(odd, model)
    assert kept.columns == odd.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "4", "None"]
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_toxicity_without_labels(talk):
    model = toxicity.fit_toxicity(talk, talk.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert {r.score for r in toxicity.score_toxicity(talk, model).collect()} == {0.0}


def test_scores_keep_the_class_shares_of_all_labels(spark, monkeypatch):
    rng = np.random.default_rng(11)
    # One harsh word in every text, so that the text does not tell the classes apart.
    rows = [(i, f"{prose(rng, 20)} {HARSH[i % 3]}", int(i % 10 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int").cache()
    for module in (quality, toxicity):
        monkeypatch.setattr(module, "EXAMPLES_PER_CLASS", 250)
    evidence = quality.score_quality(docs, quality.fit_quality(docs, docs), "label", "label").agg(F.avg("evidence"))
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs)).agg(F.avg("score"))
    assert abs(evidence.first()[0] - 0.1) < 0.05 and abs(toxic.first()[0] - 0.1) < 0.05


def test_quality_uses_text_and_site(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng) if i % 3 else "buy !!! " * 40, "good" if i % 3 else "bad", "en") for i in range(240)]
    rows += [(900, None, None, None), (901, "", "good", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = docs.filter("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    out = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(out) == 242 and all(0 <= r.score <= 1 for r in out.values())
    assert all(out[i].keep == (i % 3 != 0) for i in range(150, 240))
    assert out[1].section_rate > out[0].section_rate


def test_site_rates_shrink_with_few_documents(spark):
    model = quality.QualityModel(np.zeros(8), np.ones(8), None, 0.7)
    docs = spark.createDataFrame([(i, "a b", "s", "en") for i in range(5)],
                                 "doc_id bigint, text string, source string, lang string")
    assert quality.score_quality(docs, model).filter("abs(section_rate - 0.7) > 1e-6").isEmpty()


def test_language_model_counts_and_beats_word_frequencies(spark):
    rng = np.random.default_rng(5)
    follow = {w: rng.choice(SYLLABLES, 2) for w in SYLLABLES}
    texts = []
    for _ in range(400):
        words = [str(rng.choice(SYLLABLES))]
        while len(words) < 40:
            words.append(str(rng.choice(follow[words[-1]])))
        texts.append(" ".join(words))
    texts[3] = "Zebra zebra UNSEEN" + chr(0xA0) + "x"
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    train = docs.filter("doc_id > 3 and doc_id < 300")
    model = pitman_yor.fit_language_model(train)
    out = pitman_yor.score_texts(docs, model).collect()
    assert len(out) == len(rows)

    def tokens(text):
        return (text or "").encode().lower().split() + [b"\n"]

    counts = Counter(t for i, text in rows if 3 < i < 300 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (total, types)
    expected = sorted((i, len(tokens(t)), sum(w in counts for w in tokens(t)), round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out) == expected
    unseen = [r for r in out if 300 <= r.doc_id < 400]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_every_word_of_a_varied_text_is_known(spark):
    rows = [(i, f"the word w{i % 7} and w{i % 3}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = pitman_yor.fit_language_model(docs)
    assert pitman_yor.score_texts(docs, model).filter("n_known != 6 or score is null").isEmpty()


def test_rare_words_are_learned_from_the_two_words_before(spark):
    known = [(i, f"left{i} mid right{i}") for i in range(1500)] * 2
    model = pitman_yor.fit_language_model(spark.createDataFrame(known, "doc_id bigint, text string"))
    pairs = [(1000 * k + i, f"left{i} mid right{i + k}") for i in range(100) for k in (0, 1)]
    out = {r.doc_id: r.score for r in pitman_yor.score_texts(
        spark.createDataFrame(pairs, "doc_id bigint, text string"), model).collect()}
    assert all(out[i] > out[1000 + i] + 1 for i in range(100))


def test_probabilities_add_up_in_every_context(spark):
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, prose(rng, 30)) for i in range(40)], "doc_id bigint, text string")
    model = pitman_yor.fit_language_model(docs)
    words = {r.w: 10 ** r.log for r in model.words.collect()}
    assert math.isclose(sum(words.values()) + 10 ** model.unseen, 1, abs_tol=1e-6)
    other = {r.c1: 10 ** r.other for r in model.contexts[-1].collect()}
    total = dict(other)  # the parent's share, less what it gives to words that the context has itself
    for r in model.dishes[-1].collect():
        total[r.c1] += 10 ** r.log - other[r.c1] * words[r.w]
    assert np.allclose(list(total.values()), 1, atol=1e-6)


def test_probabilities_are_averaged_over_several_seatings(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(SYLLABLES[:12], 40)) for _ in range(60)]
    model = pitman_yor.fit_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    samples = range(pitman_yor.SAMPLES)
    words = {r.w: r for r in model.words.collect()}
    shares = model.contexts[-1].collect()
    assert len(samples) > 1
    assert len({tuple(r[pitman_yor.OTHER[i]] for r in shares) for i in samples}) == len(samples)
    # An unknown word after an unknown one: only the empty context knows the end that follows them.
    end = np.array([xxhash.xxh64_intdigest(b"\n")], dtype=np.uint64).view(np.int64)[0]
    start = np.zeros(1, dtype=np.uint64)
    contexts = []
    for _ in range(pitman_yor.CONTEXT_WORDS):
        start = pitman_yor.mix(start, np.array([end]).view(np.uint64))
        contexts.append(int(start.view(np.int64)[0]))
    passed = np.zeros(len(samples))
    for k, table in enumerate(reversed(model.contexts)):
        row = table.filter(F.col(f"c{k + 1}") == contexts[k]).first()
        passed += [row[name] for name in pitman_yor.OTHER]
    unknown = np.log10(np.mean(10 ** (passed + model.unseen_by_sample)))
    last = np.log10(np.mean([10 ** words[end][name] for name in pitman_yor.LOG]))
    score = pitman_yor.score_texts(spark.createDataFrame([(1, "nowhere")], "doc_id bigint, text string"), model).first()
    assert math.isclose(score.score, unknown + last, abs_tol=1e-9)


def test_sampling_leaves_out_what_occurs_once_and_keeps_the_model_only(spark, monkeypatch):
    texts = [f"left{i} mid{i} right{i}" for i in range(50)] + ["left0 mid0 other"]
    sizes, stage = {}, pitman_yor.staged

    def counted(df, name):
        table = stage(df, name)
        sizes.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(pitman_yor, "staged", counted)
    before = len(common._made)
    model = pitman_yor.fit_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    # Repeated are "left0" after an end and "mid0" after "left0"; and these two words and the end by themselves.
    assert set(sizes["customers-1"]) == {2} and set(sizes["customers-0"]) == {3}
    assert len(common._made) - before == 1 + len(model.dishes) + len(model.contexts)


def test_seating_keeps_bounds():
    customers = np.array([0, 1, 2, 50, 10**9], dtype=float)
    keys = np.array([zlib.crc32(b"%d" % i) for i in range(5)], dtype=np.uint64)
    tables = pitman_yor.seat(customers, np.full(5, 0.5), 0.5, keys, 1)
    assert tables[0] == 0 and tables[1] == 1 and (tables[1:] >= 1).all() and (tables <= customers).all()
