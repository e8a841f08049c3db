"""Which tokens of two tokenizers cover the same text, found word by word.

Both tokenizers must never join text across a single blank between two other
characters. Texts are therefore cut there, and what a word's tokens look like is
computed once and remembered by the worker process.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 2048
WORDS_A_TEXT = 64
LINK = np.dtype([("pair", "<u4"), ("times", "<u4")])


class Aligned(NamedTuple):
    """Tokens of one word or text: ``groups`` as text, ``links`` as ``LINK`` records, ``sizes`` as three counts.

    ``groups`` reads ``a1,a2|b1;a3|b2;`` with the ids of both tokenizers. The
    counts are tokens of the first, tokens of the second and groups.
    """

    groups: bytes
    links: bytes
    sizes: bytes


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable bytes stand for themselves; all others take the next characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and count of every id that a group holds, by group."""
    keys, times = np.unique(group.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), times


class TokenPairs:
    """Aligns the tokens of a byte-level tokenizer (first) and a sentence-piece model (second)."""

    def __init__(self, first_path: str, second_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._first = Tokenizer.from_file(first_path)
        self._first.encode_special_tokens = True
        self._second = sentencepiece.SentencePieceProcessor(model_file=second_path)
        alphabet = byte_alphabet()
        tokens = [self._first.id_to_token(i) for i in range(self._first.get_vocab_size())]
        first = [bytes(alphabet[c] for c in t) if alphabet.keys() >= set(t) else t.encode() for t in tokens]
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        second = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(pieces)]
        self.second_size = len(pieces)
        self._bytes = (first, second)
        self._lengths = tuple(np.array([len(b) for b in side], dtype=np.int64) for side in self._bytes)
        # Every id as text in four forms: followed by a comma or, at a group's end, by | or ;.
        self._written = [b"%d%s" % (i, mark) for side, end in zip(self._bytes, (b"|", b";"), strict=True)
                         for mark in (b",", end) for i in range(len(side))]
        self._written_lengths = np.array([len(w) for w in self._written], dtype=np.int64)
        self._known: dict[str, Aligned | None] = {}

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, each with a blank before it, in both vocabularies.

        A text's first and last words may begin or end with white space. It would join the blank
        between two words, so these words are encoded by themselves.
        """
        texts: list[str] = []
        for alone, run in groupby(words, lambda word: word[0].isspace() or word[-1].isspace()):
            size = 1 if alone else WORDS_A_TEXT
            texts += map(" ".join, batched(run, size))
        first = self._first.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        second = self._second.encode(texts, num_threads=1)
        return (np.fromiter(chain.from_iterable(e.ids for e in first), dtype=np.int64),
                np.fromiter(chain.from_iterable(second), dtype=np.int64))

    def _align(self, words: list[str]) -> list[Aligned | None]:
        ids = self._encode(words)
        spelt = [(" " + word).encode("utf-8", "surrogatepass") for word in words]
        text = b"".join(spelt)
        if any(b"".join(map(known.__getitem__, side.tolist())) != text
               for known, side in zip(self._bytes, ids, strict=True)):
            if len(words) == 1:
                return [None]
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:])
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, ids, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, end) for end in ends]
        word_ends = np.searchsorted(shared, np.cumsum([len(s) for s in spelt])) + 1

        # Ids as text: the first tokenizer's of a group, then the second's.
        codes, offset = [], 0
        for known, side, end in zip(self._bytes, ids, ends, strict=True):
            codes.append(offset + side + len(known) * np.isin(end, shared, assume_unique=True))
            offset += 2 * len(known)
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        codes = np.concatenate(codes)[order]
        written = b"".join(map(self._written.__getitem__, codes.tolist()))
        tokens = [np.searchsorted(group, word_ends) for group in groups]
        cuts = np.cumsum(self._written_lengths[codes])[tokens[0] + tokens[1] - 1]

        # Links: each id of the first that a group holds with each of the second.
        (group, left, n), (other, right, m) = (_distinct(g, side) for g, side in zip(groups, ids, strict=True))
        start, stop = np.searchsorted(other, group), np.searchsorted(other, group, side="right")
        partners = stop - start
        at = np.repeat(start - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        links = np.empty(len(at), dtype=LINK)
        links["pair"] = np.repeat(left, partners) * self.second_size + right[at]
        links["times"] = np.repeat(n, partners) * m[at]
        link_cuts = np.searchsorted(np.repeat(group, partners), word_ends) * LINK.itemsize
        links = links.tobytes()

        sizes = np.diff(np.stack([*tokens, word_ends], axis=1), axis=0, prepend=0).astype("<u4").tobytes()
        out, a, b = [], 0, 0
        for i, (c, d) in enumerate(zip(cuts.tolist(), link_cuts.tolist(), strict=True)):
            out.append(Aligned(written[a:c], links[b:d], sizes[12 * i:12 * i + 12]))
            a, b = c, d
        return out

    def align(self, texts: list[str | None]) -> list[Aligned | None]:
        """Tokens of every whole text with a blank before it.

        ``None`` stands for null and empty texts and for those that a tokenizer does not give back.
        """
        split = [BETWEEN_WORDS.split(" " + text) if text else None for text in texts]
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for words in split:
            if words:
                words[0] = words[0][1:]  # all other words lost their blank when the text was cut
        new = list({word for words in split if words for word in words if word not in known})
        for i in range(0, len(new), WORDS_AT_ONCE):
            part = new[i:i + WORDS_AT_ONCE]
            known.update(zip(part, self._align(part), strict=True))
        return [self._joined([known[word] for word in words]) if words else None for words in split]

    @staticmethod
    def _joined(parts: list[Aligned | None]) -> Aligned | None:
        if None in parts:
            return None
        groups, links, sizes = zip(*parts, strict=True)
        return Aligned(b"".join(groups), b"".join(links), b"".join(sizes))


@lru_cache(maxsize=2)
def token_pairs(first_path: str, second_path: str) -> TokenPairs:
    """One aligner per worker process, so that later tasks find its words remembered."""
    return TokenPairs(first_path, second_path)
