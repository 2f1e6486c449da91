"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.batches import map_texts
from supplysentry.llm.pieces import list_array

# How byte-level vocabularies cut a text before they merge.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT_FORMS = ("'re", "'ve", "'ll")
SPACES = regex.compile(r"\s{2,}")
# A single space between two words, the only place where a text is cut for the cache.
BETWEEN_WORDS = regex.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 600_000
LONGEST_REMEMBERED = 64
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of all prefixes of a text in one pass.

    The last token of a prefix is the one vocabulary entry that ends there and
    would stay apart from the last token before it when the two are merged.  So the
    count at each position follows from the count at the start of that token.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.tokens = [as_bytes(piece) for piece in spec["model"]["vocab"] if piece not in self.special]
        # Finds all entries that end at each byte; it takes text, so a byte stands as the character of its number.
        self.entries = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            self.entries.add_word(token.decode("latin-1"), (number, len(token)))
        self.entries.make_automaton()
        self.apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of one cut, by merging the adjacent pair of lowest rank again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, NEVER) for pair in zip(parts, parts[1:])]
            if (best := min(ranks)) == NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether the two tokens, merged as one piece of text, come out as they are; ``before`` is -1 at the start."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        pair = [self.tokens[token]] if before < 0 else [self.tokens[before], self.tokens[token]]
        known = self.apart[before << 32 | token] = self.merge(b"".join(pair)) == pair
        return known

    def _cut_counts(self, cut: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece of text that is merged on its own."""
        data = cut.encode()
        counts, last, apart = [0] * (len(data) + 1), [-1] * (len(data) + 1), self.apart
        for end, (token, length) in self.entries.iter(data.decode("latin-1")):
            if counts[end + 1]:
                continue
            start = end + 1 - length
            known = apart.get(last[start] << 32 | token)
            if known or known is None and self._stays_apart(last[start], token):
                counts[end + 1] = counts[start] + 1
                last[end + 1] = token
        if len(data) == len(cut):
            return counts[1:]
        # Only positions between characters count: those that no continuation byte follows.
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def _word_counts(self, word: str) -> bytes:
        """The same for text that is cut by the pattern, where a prefix may be cut otherwise than the whole."""
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return array("i", self._cut_counts(word)).tobytes()
        counts, total = [], 0
        for cut in PATTERN.findall(word):
            inner = self._cut_counts(cut)
            if cut in SHORT_FORMS:
                inner[1] = 2  # its first two characters alone are no short form, but two cuts
            counts += [total + c for c in inner]
            total = counts[-1]
        for run in SPACES.finditer(word):
            # A run of spaces loses its last one to the next word only when that word has begun.
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.start() : run.end()] = [before + c for c in self._cut_counts(run[0])]
        return array("i", counts).tobytes()

    def _plain_counts(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        tidy = not (text[0].isspace() or text[-1].isspace() or SPACES.search(text))
        first, *rest = text.split(" ") if tidy else BETWEEN_WORDS.split(text)
        found = list(map(self.words.get, rest))
        if None in found:
            for i, counts in enumerate(found):
                if counts is None:
                    found[i] = self._word_counts(" " + rest[i])
                    if len(rest[i]) <= LONGEST_REMEMBERED:
                        self.words[rest[i]] = found[i]
        within = np.frombuffer(b"".join([self._word_counts(first), *found]), np.int32)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.cumsum(np.concatenate([[len(first)], lengths]))
        totals = np.cumsum(within[ends - 1])
        return within + np.repeat(np.concatenate([[0], totals[:-1]]), np.diff(ends, prepend=0)).astype(np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of 0, 1, 2, ... characters; the last is that of the text.

        A special token inside the text counts as one as soon as it is complete;
        until then its characters are ordinary text.
        """
        if len(self.words) > REMEMBERED:
            self.words.clear()
        found, start, total = [np.zeros(1, np.int32)], 0, 0
        for special in self.specials.finditer(text) if self.specials else ():
            before = special.start() - start
            counts = np.concatenate([[0], self._plain_counts(text[start : special.end() - 1])]) + total
            total = counts[before] + 1
            found += [counts[1:], [total]]
            start = special.end()
        found.append(self._plain_counts(text[start:]) + total)
        return np.concatenate(found).astype(np.int32)


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def token_prefixes(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_bytes, prefix_tokens`` for every row of ``docs`` (``doc_id, text``).

    Element ``i`` (from 0) of ``prefix_tokens`` is the number of tokens of the first ``i``
    characters, without begin, end or added special tokens.  Null and empty texts give
    ``[0]``.  Repeated rows each get a row; other columns are not read.
    """
    with open(os.path.expandvars(vocabulary_path), "rb") as file:
        vocabulary = file.read()

    def make() -> Callable[[list[str]], list]:
        counter = _counter(vocabulary)
        return lambda texts: [pa.array([len(t.encode()) for t in texts], pa.int64()), list_array([counter.counts(t) for t in texts])]

    return map_texts(docs, "n_bytes bigint, prefix_tokens array<int>", make)


def token_count(prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("bigint")


def longest_prefix(limit: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Characters that a text can keep at the front without exceeding ``limit`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda count, i: F.when(count <= limit, i)))
