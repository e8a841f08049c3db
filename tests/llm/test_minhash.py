"""MinHash near-duplicates against brute force on texts made up for the tests."""

from itertools import combinations

import numpy as np

from forgepulse.llm import minhash
from forgepulse.llm.minhash_signature import BINS, shingles, signature

SCHEMA = "doc_id bigint, text string"


def variants(rng, count, length, changes):
    """Texts that differ from a common one in up to ``changes`` words."""
    base = [f"w{n}" for n in rng.integers(0, 9000, length)]
    out = []
    for _ in range(count):
        words = list(base)
        for at in rng.integers(0, length, rng.integers(0, changes + 1)):
            words[at] = f"x{rng.integers(0, 9000)}"
        out.append(" ".join(words))
    return out


def expected(rows):
    sets = {doc_id: set(shingles((text or "").encode(), 3)) for doc_id, text in rows}
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(docs, **options):
    return {row[0]: tuple(row)[1:] for row in minhash.near_duplicate_documents(docs, **options).collect()}


def test_components_equal_brute_force_in_one_task_and_in_slices(spark):
    rng = np.random.default_rng(3)
    texts = [text for _ in range(12) for text in variants(rng, 9, int(rng.integers(20, 400)), 8)]
    texts += variants(rng, 60, 120, 9)  # many of these are close to some and not to others
    texts += [None, "", " \n", "one", "ONE", "one two", "one  two\t", "a b c", "A b C", "word " * 30_000]
    rows = [(int(i), text) for i, text in zip(rng.permutation(len(texts)), texts, strict=True)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs) == expected(rows)
    assert found(docs, slice_shingles=700) == expected(rows)


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(4)
    agree = []
    for _ in range(60):
        common, left, right = (rng.integers(0, 2 ** 63, n, dtype=np.uint64) for n in (60, 20, 20))
        agree.append(np.mean(signature(np.unique(np.concatenate([common, left])))
                             == signature(np.unique(np.concatenate([common, right])))))
    assert abs(np.mean(agree) - 0.6) < 0.03 and len(signature(np.array([5], dtype=np.uint64))) == BINS


def test_odd_rows(spark):
    same = "the same few words again and again"
    docs = spark.createDataFrame([(4, same, 1), (4, same, 1), (None, same, 2), (9, same.upper(), 3), (None, None, 4)],
                                 SCHEMA + ", component_id int")
    rows = sorted((tuple(r) for r in minhash.near_duplicate_documents(docs).collect()), key=str)
    assert rows == sorted([(4, 5, 4, True), (4, 5, 4, True), (None, 5, 4, False), (9, 5, 4, False),
                           (None, 0, None, False)], key=str)
    assert minhash.near_duplicate_documents(docs.limit(0)).count() == 0
