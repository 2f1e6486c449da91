"""Score texts with a language model: context-tree weighting over bytes, next to a word baseline.

The texts to score and to learn from are the same table.  Counts of all contexts and
words are gathered from every training document.  The counts give each byte that
occurs after some context its probability; a text's score is the sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.batches import ROWS_AT_ONCE
from supplysentry.llm.stored import written
from supplysentry.llm.sums import Sums

# Bytes of context.  A key holds them, latest first, and then the byte that follows.
DEPTH = 6
# Keys that share this many latest bytes of context are summed up together.
TOGETHER = 3
END = b"\n"
BYTES_AT_ONCE = 1 << 21
# Distinct keys that a task counts before it hands its counts on.
KEYS_AT_ONCE = 1_000_000
# Parts into which the keys of contexts are dealt, and as many again for words.
PART_BITS = 12
WORDS = 1 << PART_BITS
# Keys that every task gets to look up itself; all others are joined.
AT_HAND = {"bytes": 2_000_000, "words": 1_000_000}


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive arguments (Stirling's series from 8 on)."""
    x = np.asarray(x, np.float64)
    small = sum(np.log(x + i) for i in range(8))
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - small


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Nodes:
    """The nodes of one depth: for each context and each beginning of the next byte, how often a 0 and a 1 came next.

    An id is the context followed by one byte for the beginning: a leading 1 and the bits so far.
    """

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray  # log probability of what the contexts one byte longer saw

    @property
    def log_weighted(self) -> np.ndarray:
        """Log of the even mix of this node's own estimate and that of the longer contexts."""
        return np.logaddexp(log_kt(self.zeros, self.ones), self.log_below) - np.log(2)

    def predict(self, at: np.ndarray, bit: np.ndarray, longer: np.ndarray, longer_seen: np.ndarray) -> np.ndarray:
        """Probability of a bit at some nodes, given what the longer contexts say of it.

        A context that training never saw adds nothing: its shorter one decides.
        """
        zeros, ones = self.zeros[at], self.ones[at]
        own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        weight = np.exp(log_kt(self.zeros, self.ones) - np.log(2) - self.log_weighted)[at]
        return np.where(longer_seen, weight * own + (1 - weight) * longer, own)


def _beginnings(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the 8 bits of each byte: the beginning before it, and the bit."""
    level = np.arange(8).reshape(-1, 1)
    return (1 << level) | (byte >> (8 - level)), (byte >> (7 - level)) & 1


def _parents(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Ids one byte of context shorter, and each node's place among them."""
    return np.unique((nodes.ids >> 16 << 8) | (nodes.ids & 255), return_inverse=True)


def _shorter(nodes: Nodes) -> Nodes:
    ids, at = _parents(nodes)
    add = lambda values: np.bincount(at, values, len(ids))
    log_weighted = log_kt(nodes.zeros, nodes.ones) if np.isnan(nodes.log_below).all() else nodes.log_weighted
    return Nodes(ids, add(nodes.zeros), add(nodes.ones), add(log_weighted))


def tree(keys: np.ndarray, counts: np.ndarray, depth: int, shortest: int) -> list[Nodes]:
    """Nodes of all depths from ``depth`` down to ``shortest`` for keys that occurred ``counts`` times in training."""
    beginning, bit = _beginnings(keys & 255)
    ids, at = np.unique((keys >> 8 << 8) | beginning, return_inverse=True)
    ones = np.bincount(at.ravel(), (bit * counts).ravel(), len(ids))
    zeros = np.bincount(at.ravel(), ((1 - bit) * counts).ravel(), len(ids))
    levels = [Nodes(ids, zeros, ones, np.full(len(ids), np.nan))]
    for _ in range(depth - shortest):
        levels.append(_shorter(levels[-1]))
    return levels


def log10_probabilities(keys: np.ndarray, counts: np.ndarray, depth: int, top: list[Nodes]) -> np.ndarray:
    """Log10 probability of each key's byte after its context.

    The keys share their latest bytes of context; ``top`` has the nodes of the shorter
    contexts, longest first, from all keys.
    """
    beginning, bit = _beginnings(keys & 255)
    levels = tree(keys, counts, depth, len(top)) + top
    probability, seen = np.full(bit.shape, 0.5), np.zeros(bit.shape, bool)
    for length, nodes in zip(range(depth, -1, -1), levels):
        at = np.searchsorted(nodes.ids, (keys >> (8 * (depth - length + 1)) << 8) | beginning)
        if length == depth:  # no longer context to mix with
            zeros, ones = nodes.zeros[at], nodes.ones[at]
            probability = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        else:
            probability = nodes.predict(at, bit, probability, seen)
        seen = nodes.zeros[at] + nodes.ones[at] > 0
    return np.log10(probability).sum(axis=0)


class Table:
    """Values by key in open addressing, looked up many at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        slot = self._slots(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of several keys for a slot one stays
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and the places of those that have none."""
        slot = self._slots(keys)
        there = self.keys[slot]
        values = self.values[slot]
        todo, missing = np.flatnonzero(there != keys), []
        while len(todo):
            values[todo] = 0
            empty = self.keys[slot[todo]] == -1
            missing.append(todo[empty])
            todo = todo[~empty]
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
            hit = self.keys[slot[todo]] == keys[todo]
            values[todo[hit]] = self.values[slot[todo[hit]]]
            todo = todo[~hit]
        return values, np.sort(np.concatenate(missing)) if missing else np.empty(0, np.int64)


@dataclass
class Encoded:
    """Some texts as keys: words in ``words``, bytes with their contexts by :meth:`byte_keys`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Encoded:
        """Lower-case A-Z, put one space between words and an end behind them; contexts begin with ends."""
        words = [[*(t or "").encode().lower().split(), END] for t in texts]
        parts = [END * DEPTH + b" ".join(w[:-1]) + END for w in words]
        ends = np.cumsum([len(p) for p in parts])
        digests = b"".join(xxhash.xxh64_digest(w) for ws in words for w in ws)
        # 62 bits of the hash, which leaves room for a mark and the sign.
        keys = (np.frombuffer(digests, ">u8") >> np.uint64(2)).astype(np.int64)
        starts = np.concatenate([[0], ends[:-1]]) + DEPTH
        return cls(np.frombuffer(b"".join(parts), np.uint8), starts, ends, keys, np.cumsum([len(w) for w in words]))

    def byte_keys(self) -> Iterator[tuple[int, np.ndarray]]:
        """Keys of all places from :data:`DEPTH` on, part by part, each with the place of its first."""
        for start in range(DEPTH, len(self.data), BYTES_AT_ONCE):
            part = self.data[start - DEPTH : start + BYTES_AT_ONCE].astype(np.int64)
            count = len(part) - DEPTH
            key = part[DEPTH - 1 : DEPTH - 1 + count].copy()
            for back in range(2, DEPTH + 1):
                key <<= 8
                key |= part[DEPTH - back : DEPTH - back + count]
            key <<= 8
            key |= part[DEPTH:]
            yield start, key


def _rows(part: np.ndarray, keys: np.ndarray, seen: np.ndarray, trained: np.ndarray) -> pa.RecordBatch:
    """One row per part, with its keys and counts as lists."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = pa.array(np.append(starts, len(part)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(column[order], pa.int64())) for column in (keys, seen, trained)]
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), *lists], names=["part", "keys", "seen", "trained"])


def _dealt(kind: str, sums: Sums) -> pa.RecordBatch:
    """What was counted, dealt into parts: byte keys by their latest bytes of context, words by their hash."""
    keys, seen, trained = sums.total()
    if kind == "words":
        return _rows(WORDS + (keys & (WORDS - 1)), keys, seen, trained)
    latest = (keys >> (8 * (DEPTH + 1 - TOGETHER))).astype(np.uint64)
    return _rows((latest * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PART_BITS)).astype(np.int64), keys, seen, trained)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the keys of all documents, those of training documents also apart.

    Whenever a task holds :data:`KEYS_AT_ONCE` distinct keys, it hands their counts on
    and starts anew, so that its memory does not grow with its share of the text.
    """
    found = {"bytes": Sums(KEYS_AT_ONCE), "words": Sums(KEYS_AT_ONCE)}

    def add(kind: str, keys: np.ndarray, training: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Counting equal keys of a small part first keeps the rest short.
        marked, counts = np.unique(keys << 1 | training, return_counts=True)
        sums = found[kind]
        sums.add(marked >> 1, counts, counts * (marked & 1))
        if sums.full:
            yield _dealt(kind, sums)
            found[kind] = Sums(KEYS_AT_ONCE)

    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            texts = Encoded.of(part.column("text").to_pylist())
            training = np.array(part.column("training").to_pylist(), np.int64)
            yield from add("words", texts.words, np.repeat(training, np.diff(texts.word_ends, prepend=0)))
            mark = np.repeat(training.astype(np.int8), np.diff(texts.ends, prepend=0))
            for back in range(1, DEPTH + 1):
                mark[texts.starts - back] = 2  # what stands before a text is no part of it
            for place, keys in texts.byte_keys():
                marks = mark[place : place + len(keys)]
                yield from add("bytes", keys[marks < 2], marks[marks < 2].astype(np.int64))
    for kind, sums in found.items():
        if sums.lists:
            yield _dealt(kind, sums)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the counts of each part, whose rows follow one another.

    With each part of contexts goes what it contributes to the nodes of contexts one
    byte shorter than those that keep it together.
    """
    part, sums = -1, Sums(KEYS_AT_ONCE)

    def finished() -> pa.RecordBatch:
        keys, seen, trained = sums.total()
        nodes = [np.empty(0)] * 4
        if part < WORDS:
            node = _shorter(tree(keys, trained, DEPTH, TOGETHER)[-1])
            nodes = [node.ids, node.zeros, node.ones, node.log_below]
        types = [pa.int64()] * 4 + [pa.float64()] * 3
        lists = [pa.array([column], pa.list_(t)) for column, t in zip([keys, seen, trained, *nodes], types)]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *lists], names=["part", "keys", "seen", "trained", "ids", "zeros", "ones", "log_below"])

    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for start, end in zip(cuts, cuts[1:]):
            if parts[start] != part:
                if sums.lists:
                    yield finished()
                part, sums = int(parts[start]), Sums(KEYS_AT_ONCE)
            rows = batch.slice(start, end - start)
            sums.add(*(rows.column(name).flatten().to_numpy() for name in ("keys", "seen", "trained")))
    if sums.lists:
        yield finished()


def _byte_probabilities(counts: DataFrame) -> DataFrame:
    """``key, seen, value``: log10 probability of each key's byte after its context, from the merged parts.

    A part holds all keys of its contexts, so that it needs from elsewhere only the nodes
    of contexts with fewer than :data:`TOGETHER` bytes.  Those are few, whatever the
    amount of text, and every task gets them.
    """
    nodes = counts.select(F.explode(F.arrays_zip("ids", "zeros", "ones", "log_below")).alias("n")).groupBy("n.ids")
    rows = nodes.agg(*[F.sum(f"n.{c}").alias(c) for c in ("zeros", "ones", "log_below")]).toArrow().sort_by("ids")
    top = [Nodes(*(rows.column(c).to_numpy() for c in ("ids", "zeros", "ones", "log_below")))]
    while len(top) < TOGETHER:
        top.append(_shorter(top[-1]))
    shared = counts.sparkSession.sparkContext.broadcast(top)

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("keys").value_lengths().to_numpy())
            start = 0
            while start < batch.num_rows:  # several small parts at once, or one large one
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + KEYS_AT_ONCE // 8, "right")))
                keys, seen, trained = (batch.column(c).slice(start, end - start).flatten() for c in ("keys", "seen", "trained"))
                value = log10_probabilities(keys.to_numpy(), trained.to_numpy(), DEPTH, shared.value)
                yield pa.RecordBatch.from_arrays([keys, seen, pa.array(value)], names=["key", "seen", "value"])
                start = end

    return counts.select("keys", "seen", "trained").mapInArrow(probabilities, "key bigint, seen bigint, value double")


def _at_hand(values: DataFrame, most: int) -> Table:
    """The most frequent keys of ``key, seen, value``, at most ``most`` of them."""
    sizes = values.groupBy(F.floor(F.log2("seen") * 4).alias("size")).count().collect()
    least, total = 0.0, 0
    for size, count in sorted(((r["size"], r["count"]) for r in sizes), reverse=True):
        total += count
        if total > most:
            least = size + 1
            break
    rows = values.where(F.floor(F.log2("seen") * 4) >= least).select("key", "value").toArrow()
    return Table(rows.column("key").to_numpy(), rows.column("value").to_numpy())


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) with models learnt from those where ``training`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``.  A text is a sequence of words (runs without ASCII white space, A-Z
    lower-cased) and one end, which counts as a token.  ``base_score`` is the log10
    probability from word counts with one added to each; ``score`` that of the context
    tree, and ``bits_per_byte`` its code length.  Null texts count as empty; a null
    ``training`` as false.  Repeated rows count and are scored as often as they occur.
    """
    training = F.coalesce(training, F.lit(False))
    marked = docs.select("doc_id", "text", training.alias("training"))
    sums = "part int, keys array<bigint>, seen array<bigint>, trained array<bigint>"
    tallied = marked.select("text", "training").mapInArrow(_tally, sums)
    nodes = "ids array<bigint>, zeros array<double>, ones array<double>, log_below array<double>"
    counts = written(tallied.repartition("part").sortWithinPartitions("part").mapInArrow(_merged, f"{sums}, {nodes}"))
    words = counts.where(F.col("part") >= WORDS).select(F.explode(F.arrays_zip("keys", "seen", "trained")).alias("w"))
    words = words.select(F.col("w.keys").alias("key"), "w.seen", F.log10(F.col("w.trained") + 1.0).alias("value"), "w.trained")
    total, different = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    chances = written(_byte_probabilities(counts.where(F.col("part") < WORDS)))
    at_hand = docs.sparkSession.sparkContext.broadcast((_at_hand(chances, AT_HAND["bytes"]), _at_hand(words, AT_HAND["words"])))
    names = ["doc_id", "held_out", "n_tokens", "n_bytes", "known", "base", "score", "other_bytes", "other_words"]

    def lists(values: list[np.ndarray], rows: list[np.ndarray], count: int) -> pa.ListArray:
        ends = np.cumsum(np.bincount(np.concatenate(rows), minlength=count)) if rows else np.zeros(count, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate(values) if values else [], pa.int64()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_table, words_table = at_hand.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                n, texts = part.num_rows, Encoded.of(part.column("text").to_pylist())
                values, missing = words_table.find(texts.words)
                begins = np.concatenate([[0], texts.word_ends[:-1]])
                known, base = np.add.reduceat(values > 0, begins, dtype=np.int64), np.add.reduceat(values, begins)
                other_words = lists([texts.words[missing]], [np.searchsorted(texts.word_ends, missing, "right")], n)
                score, others, rows = np.zeros(n), [], []
                for place, keys in texts.byte_keys():
                    values, missing = bytes_table.find(keys)
                    sums = np.concatenate([[0], np.cumsum(values)])
                    score += sums[np.clip(texts.ends - place, 0, len(keys))] - sums[np.clip(texts.starts - place, 0, len(keys))]
                    row = np.searchsorted(texts.ends, missing + place, "right")
                    inside = missing + place >= texts.starts[row]
                    others.append(keys[missing[inside]])
                    rows.append(row[inside])
                held_out = pa.array([not t for t in part.column("training").to_pylist()])
                tokens = np.diff(texts.word_ends, prepend=0)
                columns = [tokens, texts.ends - texts.starts, known, base, score]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), held_out, *map(pa.array, columns), lists(others, rows, n), other_words], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_bytes bigint, known bigint, base double, score double, other_bytes array<bigint>, other_words array<bigint>"
    partly = written(marked.mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()))
    # What tasks did not have at hand is joined and summed up per row.
    rare_bytes = partly.select("row", F.explode("other_bytes").alias("key")).join(chances.select("key", "value"), "key")
    rare_words = partly.select("row", F.explode("other_words").alias("key")).join(words.select("key", "value"), "key")
    rest = rare_bytes.select("row", F.col("value").alias("more_score"), F.lit(0.0).alias("more_base"), F.lit(0).alias("more_known")).unionByName(
        rare_words.select("row", F.lit(0.0).alias("more_score"), F.col("value").alias("more_base"), (F.col("value") > 0).cast("int").alias("more_known"))
    )
    rest = rest.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more_score", "more_base", "more_known")])
    plus = lambda name, more: F.col(name) + F.coalesce(F.col(more), F.lit(0))
    score = plus("score", "more_score")
    return partly.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        plus("known", "more_known").alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * float(np.log10(total + different + 1))).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
