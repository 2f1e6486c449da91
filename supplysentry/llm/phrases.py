"""Phrases whose words stand together more often than their parts suggest.

Word sequences are counted by Rabin-Karp fingerprints: prefix sums of a polynomial
give the fingerprint of any sequence from two places.  A sequence can only be frequent
if both sequences one word shorter are, so each length counts only what the length
before leaves open, and the shuffle moves fingerprints, not text.  Last, the text is
read once more: where a fingerprint points to a frequent phrase, the words that stand
there are compared, and the counts that the scores need are those of equal text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.stored import written
from supplysentry.llm.sums import Sums

LONGEST = 5
# Text of about this many bytes is looked at together; a stretch ends where no phrase goes on.
BYTES_AT_ONCE = 1 << 20
# Distinct fingerprints that a task counts before it hands its counts on.
KEYS_AT_ONCE = 500_000
# Frequent fingerprints are handed to all tasks as a table of so many bits, whatever their number.
# A bit that two of them share can only let through what is counted and dropped later.
FILTER_BITS = 26

WORD, BLANK, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = BLANK
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _all_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, factor))) for factor in (base, inverse))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base modulo 2**64, and their inverses."""
    step = BYTES_AT_ONCE // 2
    return tuple(p[:count] for p in _all_powers(max(3, -(-count // step)) * step))


def _stirred(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Stretch:
    """The words of some lower-cased bytes, and the fingerprints of all sequences of them.

    ``seeds`` gives a number for every byte range in ``starts`` (one per document), which
    keeps the fingerprints of different languages apart.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, seeds: np.ndarray):
        kind = KIND[data]
        edges = np.flatnonzero(np.diff(kind == WORD, prepend=False, append=False))
        self.data, self.seeds, self.starts, self.ends = data, seeds, edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == BREAK)[self.starts]
        self.document = np.searchsorted(starts, self.starts, "right") - 1
        powers, inverses = _powers(len(data) + 1)
        before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=before[1:])
        self.words = _stirred((before[self.ends] - before[self.starts]) * inverses[self.starts] ^ seeds[self.document])
        self.before = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * powers[: len(self.words)], out=self.before[1:])

    def sequences(self, length: int, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each sequence within a piece that the filters of shorter ones let pass.

        ``frequent`` has one filter per length from 1 on; one for ``length`` itself is applied as well.
        """
        count = max(0, len(self.words) - length + 1)
        first = np.flatnonzero(self.piece[:count] == self.piece[length - 1 :][:count])
        for shorter in range(max(1, length - 1), min(length, len(frequent)) + 1):
            for skipped in range(length - shorter + 1):
                first = first[_passes(frequent[shorter - 1], self._fingerprints(first + skipped, shorter))]
        return first, self._fingerprints(first, length).view(np.int64)

    def _fingerprints(self, first: np.ndarray, length: int) -> np.ndarray:
        inverses = _powers(len(self.before))[1]
        return _stirred((self.before[first + length] - self.before[first]) * inverses[first] + np.uint64(length))

    def numbered(self) -> np.ndarray:
        """A number for every word, the same for two words exactly if their language and text are."""
        numbers = np.empty(len(self.words), np.int64)
        left = np.arange(len(self.words))
        while len(left):
            _, pointer, which = np.unique(self.words[left], return_index=True, return_inverse=True)
            pointer = left[pointer][which]
            same = self._same_text(left, pointer)
            numbers[left[same]] = pointer[same]
            left = left[~same]  # other text under the same fingerprint gets its own number
        return numbers

    def _same_text(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = self.ends[a] - self.starts[a]
        same = (size == self.ends[b] - self.starts[b]) & (self.seeds[self.document[a]] == self.seeds[self.document[b]])
        rows = np.flatnonzero(same & (a != b))
        size = size[rows]
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differs = self.data[np.repeat(self.starts[a[rows]], size) + offset] != self.data[np.repeat(self.starts[b[rows]], size) + offset]
        same[np.repeat(rows, size)[differs]] = False
        return same

    def texts(self) -> pa.Array:
        """The text of every word."""
        ends = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(self.words), [None, pa.py_buffer(ends), pa.py_buffer(self.data[KIND[self.data] == WORD])])


def _passes(frequent: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bit = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of little text, so that only a part of it is ever copied."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64) + 1)
    cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1
    for first, end in zip([0, *cuts], [*cuts, len(ends)]):
        yield batch.slice(first, end - first)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Stretch, list[str]]]:
    """The text of all documents in stretches, each with the languages of its documents.

    A stretch ends at a break, so that no phrase is cut, however long a text is.
    """
    for batch in (part for whole in batches for part in _parts(whole)):
        languages = batch.column("lang").to_pylist()
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in languages], np.uint64)
        texts = pc.binary_join_element_wise(pc.fill_null(batch.column("text"), ""), "", "\n").cast(pa.large_string())
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts[:-1] - starts[0]
        begin = 0
        while begin < len(data):
            end = begin + BYTES_AT_ONCE
            while end < len(data) and KIND[data[end - 1]] != BREAK:
                ahead = np.flatnonzero(KIND[data[end : end + 4096]] == BREAK)
                end += int(ahead[0]) + 1 if len(ahead) else 4096
            yield Stretch(LOWER[data[begin:end]], starts - begin, seeds), languages
            begin = end


def _counted(length: int, shared: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the fingerprints of all sequences of ``length`` words that may be frequent."""

    def handed_on(sums: Sums) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in sums.total()], names=["fingerprint", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Sums(KEYS_AT_ONCE)
        for stretch, _ in _stretches(batches):
            _, found = stretch.sequences(length, [s.value for s in shared])
            sums.add(*np.unique(found, return_counts=True))
            if sums.full:
                yield handed_on(sums)
                sums = Sums(KEYS_AT_ONCE)
        if sums.lists:
            yield handed_on(sums)

    return counted


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for every value that the upper bits of a frequent fingerprint take, eight to a byte."""
    bit = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS).alias("bit")
    cells = frequent.select(bit).groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return table.view(np.uint8)


def _materialised(shared: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Text and number of the sequences whose fingerprints are frequent; without a phrase, the number of all words."""

    def counts(languages: pa.Array, length: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        columns = [languages, pa.array(np.full(len(n), length, np.int32)), phrases, pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])

    def materialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [s.value for s in shared]
        for stretch, names in _stretches(batches):
            numbers, texts, languages = stretch.numbered(), stretch.texts(), pa.array(names, pa.string())
            words = np.bincount(stretch.document, minlength=len(names))
            filled = np.flatnonzero(words)
            yield counts(languages.take(pa.array(filled)), 0, pa.nulls(len(filled), pa.string()), words[filled])
            for length in range(1, LONGEST + 1):
                first, found = stretch.sequences(length, frequent)
                while len(first):
                    # Each fingerprint points to its first place; the text elsewhere must be the same.
                    _, pointer, which = np.unique(found, return_index=True, return_inverse=True)
                    there = first[pointer]
                    same = np.all([numbers[first + i] == numbers[there[which] + i] for i in range(length)], axis=0)
                    phrases = pc.binary_join_element_wise(*[texts.take(pa.array(there + i)) for i in range(length)], " ")
                    yield counts(languages.take(pa.array(stretch.document[there])), length, phrases, np.bincount(which[same], minlength=len(there)))
                    first, found = first[~same], found[~same]

    return materialised


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang, words, phrase, n``: how often each phrase of up to five words occurs, where that is ``least`` times or more.

    One row per language has 0 ``words``, no ``phrase`` and the number of all words.
    ``docs`` needs ``text`` and ``lang``; null texts are empty, a null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shared: list[Broadcast] = []
    for length in range(1, LONGEST + 1):
        counts = texts.mapInArrow(_counted(length, shared), "fingerprint bigint, n bigint")
        frequent = counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        shared.append(docs.sparkSession.sparkContext.broadcast(_filter(frequent)))
    found = texts.mapInArrow(_materialised(shared), "lang string, words int, phrase string, n bigint")
    summed = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return written(summed.where((F.col("n") >= least) | (F.col("words") == 0)))


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, least: int = 100, absorbed_percent: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` telling phrases of two to five words in each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase that occurs ``a`` times, in a
    language of ``n`` words, scores 1000 * a * n / (l * r), rounded down, where its parts
    occur ``l`` and ``r`` times; of all ways to cut it in two, the lowest score counts, and
    of equal ones the first cut.  A phrase is left out if a longer one that holds it
    occurs at least ``absorbed_percent`` percent as often.  Phrases don't cross punctuation
    or line ends.  Repeated rows count as often as they occur; other columns are not read.
    """
    counts = frequent_phrases(docs, least)
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    total = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("words > 0")
    parts = lambda side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"{side}_n"))
    longer = phrases.where("words > 1")

    cut = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.withColumns({"l": _part(F.lit(1), F.col("cut")), "r": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    cut = cut.join(parts("l"), ["lang", "l"]).join(parts("r"), ["lang", "r"]).join(total, "lang")
    cut = cut.withColumns({"above": exact("n") * exact("total") * F.lit(1000).cast("decimal(4,0)"), "below": exact("l_n") * exact("r_n")})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l_n", "r_n")).alias("c")
    scored = cut.groupBy("lang", "phrase", "n", "total").agg(lowest)

    inside = longer.where("words > 2").select("lang", "phrase", "words", F.col("n").alias("longer_n"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    held = inside.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("longer_n").alias("longer_n"))
    kept = scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer_n") * 100 < F.col("n") * absorbed_percent, F.lit(True)))

    named = kept.select("lang", "phrase", F.col("n").alias("a"), F.col("c.l_n").alias("l"), F.col("c.r_n").alias("r"), F.col("total").alias("n"), "c.score")
    return named.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as place").where(F.col("place") <= most).select(
        "lang", F.col("place").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
