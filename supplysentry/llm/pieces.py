"""Encode and decode texts with a SentencePiece vocabulary of merges."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from supplysentry.llm.batches import map_texts

SPACE = "▁"
# Encoded words that a worker remembers, and the longest that it does.
REMEMBERED = 600_000
LONGEST_REMEMBERED = 64
NEVER = float("inf")


class PieceEncoder:
    """Merge-based encoding from the pieces and scores of a SentencePiece model.

    The model must merge pairs by score, take texts as they are and add a space in
    front.  Its pieces hold no space after another character, so a text splits at
    each space that follows one, and every such word is encoded on its own.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(pieces[i][1:-1], 16): i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {pieces[i]: i for i in ids if i not in special}
        self.costs = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        if any(p.lstrip(SPACE).count(SPACE) for p in self.ids) or self.library.encode("a  b") == self.library.encode("a b"):
            raise ValueError("unsupported vocabulary: words can't be encoded on their own, or spaces are lost")
        bytes_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.bytes_of = [bytes_of.get(i, b"" if i in special else pieces[i].replace(SPACE, " ").encode()) for i in ids]
        self.words: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the adjacent pair with the best score merges first, the leftmost among equals."""
        ids = []
        for s in self._merge_long(word) if len(word) > LONGEST_REMEMBERED else self._merge_short(word):
            ids += [self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a plain list with one entry for each adjacent pair, which is fastest for usual words."""
        costs, never = self.costs, NEVER
        symbols = list(word)
        agenda = [costs.get(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = costs.get(symbols[i] + symbols[i + 1], never)
            if i:
                agenda[i - 1] = costs.get(symbols[i - 1] + symbols[i], never)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, so that time grows little faster than the length of the word."""
        symbols: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        costs, agenda = self.costs, []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (cost := costs.get(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (cost, left, len(pair)))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, length = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right < 0 or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has merged with another since
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s is not None]

    @staticmethod
    def split(text: str) -> list[str]:
        """The words of a text, each with the spaces in front of it; the first has the added space."""
        if not text:
            return []
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return [SPACE + p for p in parts]
        words, spaces = [], ""
        for p in parts:
            spaces += SPACE
            if p:
                words.append(spaces + p)
                spaces = ""
        return words + [spaces] if spaces else words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Every word is checked against the library when it is first met; a difference is an error."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words = [self.split(t) for t in texts]
        encoded = [list(map(self.words.get, w)) for w in words]
        new = list({w for found, ws in zip(encoded, words) if None in found for w, ids in zip(ws, found) if ids is None})
        learnt = {}
        for word, expected in zip(new, self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)):
            ids = self.merge(word)
            if ids != expected and len(word) > 1:  # the library encodes a lone space as nothing
                raise ValueError(f"merging {word!r} gives {ids}, but the library {expected}")
            learnt[word] = np.array(ids, np.int32).tobytes()
        self.words.update((w, ids) for w, ids in learnt.items() if len(w) <= LONGEST_REMEMBERED)
        joined = (b"".join([ids if ids is not None else learnt[w] for w, ids in zip(ws, found)] if None in found else found) for ws, found in zip(words, encoded))
        return [np.frombuffer(ids, np.int32) for ids in joined]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding adds in front."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        try:
            return data.decode().removeprefix(" ")
        except UnicodeDecodeError:  # bytes that no text gives
            return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of int from numpy arrays."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32), pa.int32()))


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``), without begin and end ids.

    ``decoded`` is the text that ``ids`` stand for.  Null and empty texts have no ids and
    decode to an empty text.  Repeated rows each get a row; other columns are not read.
    """
    with open(os.path.expandvars(model_path), "rb") as file:
        model = file.read()

    def make() -> Callable[[list[str]], list]:
        encoder = _encoder(model)

        def compute(texts: list[str]) -> list:
            ids = encoder.encode(texts)
            return [list_array(ids), pa.array([encoder.decode(i) for i in ids], pa.string())]

        return compute

    return map_texts(docs, "ids array<int>, decoded string", make)
