"""Near-duplicates, repeated passages and benchmark leaks against brute force on rows made up for the tests."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from forgepulse.llm import components, decontaminate, simhash, suffix_repeats

SCHEMA = "doc_id bigint, text string"


def words(rng, count):
    return [f"w{n}" for n in rng.integers(0, 5000, count)]


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_bits_by_hand():
    text = b"One two\tTHREE  four\nfive"
    shingles = [b"one two three", b"two three four", b"three four five"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(b"a B") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_every_close_pair_shares_a_table():
    masks = simhash.covering_masks(3)
    for bits in combinations(range(64), 3):
        flip = sum(1 << i for i in bits)
        assert any(not flip & mask for mask in masks)


@pytest.mark.parametrize("limit", [20_000, 3])
def test_links_equal_all_pairs_for_any_bucket_size(spark, limit):
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**63, 2**63 - 1, 6)
    prints = {int(c) for c in centres}
    for c in centres[:4]:
        for _ in range(12):
            value = int(c)
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                value ^= simhash._signed(1 << int(bit))
            prints.add(value)
    prints = sorted(prints)
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    found = [(r.a, r.b) for r in simhash.near_links(table, 3, limit).collect()]
    assert smallest_reachable(prints, found) == smallest_reachable(prints, close)


def test_every_pair_of_differing_bits_is_linked():
    for value in (0, -1, 0x123456789ABCDEF):
        for bits in combinations(range(64), 2):
            other = value ^ simhash._signed(sum(1 << i for i in bits))
            a, b = simhash.link_members(np.array([value, other], dtype=np.int64))
            assert {*a.tolist(), *b.tolist()} == {value, other}


def test_groups_of_documents_with_odd_rows(spark):
    rng = np.random.default_rng(6)
    base = words(rng, 400)
    near = [*base[:-1], "changed"]
    rows = [(5, " ".join(base)), (2, " ".join(base).upper()), (9, " ".join(near)), (7, None), (4, "  "), (4, "  "),
            (1, " ".join(words(rng, 400))), (None, " ".join(base))]
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in rows if i is not None}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    out = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    assert all(r.component_id == expected[r.doc_id] and r.fingerprint == f"{prints[r.doc_id]:016x}"
               for r in out if r.doc_id is not None)
    assert expected[5] == 2 and expected[7] == 4
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = np.random.default_rng(16)
    a, b, c, d = (" ".join(words(rng, 300)) for _ in range(4))
    rows = [(3, a), (3, a), (8, a.upper()), (None, a), (3, b), (1, c), (1, d), (9, d), (None, None), (None, " ")]
    docs = spark.createDataFrame([(*r, i % 2) for i, r in enumerate(rows)], SCHEMA + ", row_key int")
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    out = [(r.doc_id, r.text) for r in kept.collect()]
    # Id 3 names two texts and id 1 as well; each stays once. The blank rows have no id and form one group.
    assert sorted(r for r in out if r[0]) == sorted([(3, a), (3, b), (1, c), (1, d)])
    assert len([r for r in out if r[0] is None]) == 1
    assert simhash.first_of_groups(docs.limit(0)).count() == 0
    assert simhash.first_of_groups(docs.filter("doc_id = 1")).count() == 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len({roots[i] for i in range(101)}) == 1 and len({roots[i] for i in range(1000, 1100)}) == 1
    assert roots[0] != roots[1000]


def brute_passages(rows, size=50):
    split = {i: (t or "").lower().split() for i, t in rows}
    holders = {}
    for i, text in split.items():
        for k in range(len(text) - size + 1):
            holders.setdefault(tuple(text[k:k + size]), set()).add(i)
    out = set()
    for i, text in split.items():
        run = None
        for k in range(len(text) - size + 1):
            others = holders[tuple(text[k:k + size])]
            if len(others) > 1:
                if run and k <= run[1]:
                    run = [run[0], k + size, min(run[2], *others)]
                else:
                    if run:
                        out.add((i, *run))
                    run = [k, k + size, min(others)]
        if run:
            out.add((i, *run))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    shared = words(rng, 130)
    rows = [(i, " ".join(words(rng, 70) + shared[a:b] + words(rng, 60)))
            for i, (a, b) in enumerate([(0, 60), (0, 50), (0, 49), (30, 110), (55, 130), (0, 130), (20, 69)])]
    rows += [(20, rows[0][1]), (21, None), (22, "short"), (23, "same " * 300), (24, "same " * 120)]
    out = {tuple(r) for r in suffix_repeats.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == brute_passages(rows)
    assert suffix_repeats.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def seeds_of(text):
    return np.array([hash(tuple(text[i:i + 5])) for i in range(len(text) - 4)], dtype=np.int64)


def tiles_of(text, item):
    codes = seeds_of(text)
    return decontaminate.tile(np.arange(len(codes)), codes, seeds_of(item))


def brute_tiles(text, item):
    """Compare all places word by word, mark the longest match, and start again."""
    text, item, out = list(text), list(item), []
    while True:
        best = (-4, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] is not None and text[i + n] == item[j + n]:
                    n += 1
                best = min(best, (-n, i, j))
        size, i, j = -best[0], *best[1:]
        if size < 5:
            return out
        out.append((i, j, size))
        text[i:i + size], item[j:j + size] = [None] * size, [None] * size


def test_tiles_equal_brute_force():
    assert tiles_of("x a b c d e f g y a b c d e".split(), "a b c d e f g".split()) == [(1, 0, 7)]
    assert tiles_of([], []) == tiles_of(["a"] * 9, ["b"] * 9) == []
    rng = np.random.default_rng(19)
    for _ in range(60):
        text, item = (["ab"[k] for k in rng.integers(0, 2, n)] for n in (60, 30))
        assert tiles_of(text, item) == brute_tiles(text, item)


def test_one_repeated_word_is_compared_quickly(spark):
    docs = spark.createDataFrame([(1, "same " * 100_000), (2, "same " * 70), (2, "other"), (3, "same " * 90)], SCHEMA)
    items = spark.createDataFrame([(7, "same " * 100)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(docs, items).collect()}
    assert {i: r.coverage for i, r in found.items()} == {1: 1.0, 3: 0.9}
    assert [tuple(t) for t in found[1].tiles] == [(0, 0, 100)]


def test_reordered_benchmark_items_are_found(spark):
    rng = np.random.default_rng(9)
    item = words(rng, 40)
    noise = words(rng, 200)
    rows = [(1, " ".join(noise + item)), (2, ", ".join(noise[:50] + item[20:] + noise[50:60] + item[:20]).upper()),
            (3, " ".join(noise + item[:20])), (4, " ".join(noise)), (5, None), (6, ""), (None, " ".join(item))]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA + ", words string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(docs, items).collect()}
    assert set(found) == {1, 2} and len(found[2].tiles) == 2 and found[1].item_id == 7
    kept = decontaminate.without_benchmark(docs, items)
    # Rows without an id are searched like all others.
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6} and kept.count() == 4
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0
