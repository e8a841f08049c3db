"""Token alignment against a direct count on texts made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forgepulse.llm import token_alignment
from forgepulse.llm.token_pairs import TokenPairs, byte_alphabet

TEXTS = ["Hello world, it's  fine.", " leading", "trailing  ", "a\n\nb\tc", "日本 語 x", "<s> a <|endoftext|> b", "▁ no way back",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "🙂 🙂🙂 ok", "é é", None, "", " ", "Hello world, it's  fine.", "word " * 20_000]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def direct(text, first, second):
    """Groups and link counts of one text, encoded whole."""
    if not text:
        return [], Counter()
    alphabet = byte_alphabet()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelt = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
             [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if any(b"".join(side) != (" " + text).encode() for side in spelt):
        return [], Counter()
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in spelt]
    places = [{end: i + 1 for i, end in enumerate(side)} for side in ends]
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(places[0].keys() & places[1].keys()):
        k, m = places[0][end], places[1][end]
        groups.append((a[i:k], b[j:m]))
        links.update((x, y) for x in a[i:k] for y in b[j:m])
        i, j = k, m
    return groups, links


def test_scores_equal_a_direct_count(spark, paths, monkeypatch):
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    rows = list(enumerate(TEXTS)) + [(None, "Hello again"), (3, "a\n\nb\tc")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, pair int, block int")
    alignment = token_alignment.align_tokens(docs.repartition(3), *paths)
    counts = token_alignment.pair_counts(alignment)

    every = [direct(text, first, second) for _, text in rows]
    held, total, most = Counter(), Counter(), Counter()
    for _, links in every:
        held.update(links.keys())
        total.update(links)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in counts.collect()} == {
        pair: (n, total[pair]) for pair, n in held.items()}

    expected = []
    for (doc_id, _), (groups, links) in zip(rows, every, strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                         sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
                         sum(n * held[p] for p, n in links.items()),
                         hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    found = token_alignment.document_scores(alignment, counts).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_white_space_at_the_ends_of_a_text_does_not_reach_its_neighbours(paths):
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    ends = ["", " ", "  ", "\n", "\t", "\x85", "\u2009"]
    texts = [f"{start}{word}{end}" for word in ("a", "1", "é", "🙂") for start in ends for end in ends]
    for text, aligned in zip(texts, TokenPairs(*paths).align(texts), strict=True):
        groups, _ = direct(text, first, second)
        written = "".join(f"{','.join(map(str, a))}|{','.join(map(str, b))};" for a, b in groups)
        assert aligned.groups.decode() == written


def test_no_documents(spark, paths):
    alignment = token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *paths)
    assert token_alignment.document_scores(alignment, token_alignment.pair_counts(alignment)).count() == 0
