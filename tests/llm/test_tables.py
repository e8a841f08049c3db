"""Token files, source mixes, URL rules and nearest vectors on small rows made up for the tests."""

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm import ann_tree, mixing, token_codes, url_rules


def test_packed_ids_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 2**32, 500), [0, 255, 256, 65535, 65536]])
    rng.shuffle(ids)
    starts = np.array([0, 0, 1200, len(ids)])
    file = token_codes.TokenFile(io.BytesIO(token_codes.pack(ids, starts, [4, None, 9])))
    assert (file.all_tokens() == ids).all() and file.doc_ids() == [4, None, 9]
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    assert file.document(0) == [] and file.document(1) == ids[:1200].tolist()
    empty = token_codes.TokenFile(io.BytesIO(token_codes.pack(ids[:0], np.zeros(1, dtype=int), [])))
    assert empty.tokens == 0 and len(empty.all_tokens()) == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = {3: "Hello, WORLD's end\u00a0now", 1: None, 2: "", 8: "Caf\u0065\u0301 \u0130x 123 " * 500, 5: "a\u2028b \u03a3\u03a3"}
    docs = spark.createDataFrame(list(texts.items()) + [(5, "again")], "doc_id bigint, text string")
    manifest = token_codes.write_tokens(docs, str(tmp_path / "tokens"), path, file_tokens=50).cache()
    rows = token_codes.read_tokens(manifest, str(tmp_path / "tokens")).orderBy("start", "n_tokens").collect()
    tokenizer, at, every = Tokenizer.from_file(path), 0, []
    for (doc_id, text), row in zip(sorted([*texts.items(), (5, "again")], key=lambda r: (r[0], (r[1] or "").encode())),
                                   rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        at, every = at + len(ids), every + ids
    found = token_codes.tokens_at(manifest, str(tmp_path / "tokens"), spark.range(at + 5).withColumnRenamed("id", "place"))
    assert dict(map(tuple, found.collect())) == dict(enumerate(every))


def test_water_fill_against_a_loop(spark):
    sizes = {"a": 100.0, "b": 10.0, "c": 500.0, None: 40.0, "e": 0.0}
    weights = {"a": 3.0, "b": 5.0, "c": 1.0, None: 2.0, "e": 1.0}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                                 "source string, source_size double, weight double")
    target, free, left = {s: 0.0 for s in sizes}, {s for s in sizes if sizes[s]}, sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3 * sizes[s] if full else share[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    out = {r.source: r.target for r in mixing.water_fill(rows).collect()}
    assert out == pytest.approx(target)


def test_mix_meets_targets_and_repeats(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), f"s{i % 4}" if i % 5 else None, 1) for i in range(1500)]
    rows += [(5000, None, "s1", 1), (5001, "", "s9", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    first = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").cache()
    assert first.count() == len(rows) and first.filter("copies > 3 or copies < 0").isEmpty()
    for r in first.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target")
                                         .alias("target")).collect():
        assert abs(r.taken - r.target) <= 30
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*")
    assert first.exceptAll(again).isEmpty()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == first.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def judge(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_against_a_scan_of_all_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/es", "allow"), ("a.b.net", "/x/y/z", "block"), ("org", "", "block")]
    urls = ["http://www.example.com/en/1", "https://EXAMPLE.com/en/?q=1", "http://example.com", "http://x.net/es/a",
            "http://x.net/esp", "http://xnet/es/", "q://a.b.net/x/y/zz#f", "http://o.org?x=://y", None, "", "no scheme",
            "http://a.com/b://c.net/es/", "http://" + "a." * 3000 + "com/" + "p/" * 3000, "http://x.net/es/a",
            "a\nb://M.example.com/en/\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    out = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert out == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] + [1.0] * 15), (9200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    out = ann_tree.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, found in out.groupby("query_id"):
        close = np.round(unit @ unit[query], 12)
        close[query] = -2
        best = np.lexsort([np.arange(3000), -close])[:5]
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(found["score"], unit[found["vec_id"]] @ unit[query])
        hits += len(set(best) & set(found["vec_id"]))
    assert out["query_id"].nunique() == 60 and hits / 300 >= 0.9
    assert out[out.query_id == 150]["vec_id"].tolist() == [100, 101, 102, 103, 104]
    assert ann_tree.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = ann_tree.nearest_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2


def test_mix_keeps_columns_whose_names_it_uses_itself(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", i, "x", 7) for i in range(4)],
                                 "doc_id bigint, text string, source string, mix int, planned string, size int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, docs.collect()))
