"""Document fingerprints by context-triggered piecewise hashing, and their likeness."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.stored import stored

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# The rolling hash covers this many bytes.  A signature has 24 to 48 letters in usual texts, and never more than 64.
WINDOW = 7
SMALLEST_BLOCK = 3
USUAL = 48
LONGEST = 64
# Letters that two signatures must have in common in a row; shorter runs match by chance.
COMMON_RUN = 3
BYTES_AT_ONCE = 1 << 20


def _cuts(data: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which the rolling hash triggers a cut for blocks of ``block`` bytes, and the hash there."""
    places, hashes = [], []
    for start in range(0, len(data), BYTES_AT_ONCE):
        context = min(start, WINDOW - 1)
        part = np.frombuffer(data, np.uint8)[start - context : start + BYTES_AT_ONCE].astype(np.uint32)
        rolling = np.zeros(len(part), np.uint32)
        for back in range(min(WINDOW, len(part))):
            rolling[back:] += part[: len(part) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
        rolling ^= rolling >> np.uint32(15)
        rolling = rolling[context:]
        hit = np.flatnonzero(rolling % np.uint32(block) == block - 1)
        places.append(hit + start + 1)
        hashes.append(rolling[hit])
    return (np.concatenate(places), np.concatenate(hashes)) if places else (np.empty(0, np.int64), np.empty(0, np.uint32))


def _signature(data: bytes, cuts: np.ndarray) -> str:
    starts = [0, *cuts[cuts < len(data)][: LONGEST - 1].tolist()]
    return "".join(LETTERS[crc32(data[start:end]) & 63] for start, end in zip(starts, [*starts[1:], len(data)]))


def fingerprint(text: str | None) -> str:
    """``block:signature:signature of twice the block``.

    A chunk ends where the hash of the last few bytes says so, so an edit changes only
    the letters of the chunks around it.  The block, from the series 3, 6, 12, ..., is the
    usual length of a chunk and follows from the length of the text, so texts of similar
    length compare.  In repetitive texts, which may be cut far more often, the last
    letter stands for all the rest.  A null text counts as empty.
    """
    data = (text or "").encode()
    if not data:
        return f"{SMALLEST_BLOCK}::"
    block = SMALLEST_BLOCK
    while block * USUAL < len(data):
        block *= 2
    cuts, hashes = _cuts(data, block)
    return f"{block}:{_signature(data, cuts)}:{_signature(data, cuts[hashes % np.uint32(2 * block) == 2 * block - 1])}"


def _shared_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit for each letter of ``a``."""
    at: dict[str, int] = {}
    for i, letter in enumerate(a):
        at[letter] = at.get(letter, 0) | 1 << i
    everything = (1 << len(a)) - 1
    open_bits = everything
    for letter in b:
        matched = open_bits & at.get(letter, 0)
        open_bits = ((open_bits + matched) | (open_bits - matched)) & everything
    return len(a) - open_bits.bit_count()


def _signature_likeness(a: str, b: str) -> float:
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    # One less the edit distance (insertions and deletions) as a share of all letters.
    return 2 * _shared_letters(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1.

    Signatures compare only at the same block size, so the sizes must be equal or one
    twice the other.
    """
    if a == b:
        return 1.0
    (block_a, one_a, two_a), (block_b, one_b, two_b) = a.split(":"), b.split(":")
    at_a = {int(block_a): one_a, 2 * int(block_a): two_a}
    at_b = {int(block_b): one_b, 2 * int(block_b): two_b}
    return max((_signature_likeness(at_a[size], at_b[size]) for size in at_a.keys() & at_b.keys()), default=0.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many of the first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
# Where a partition begins or ends, its neighbour lies in another one; such rows carry their text on.
FIRST, LAST = 0, 1


def _compared(doc_id, text: str, own: str, following: str, next_print: str) -> tuple:
    changed = edited(text, following)
    other = fingerprint(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, other, likeness(own, other), likeness(own, next_print))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it and compare both, and it with the next document.

    Returns ``doc_id`` and the columns in :data:`RESULT` for every row of ``docs`` (``doc_id,
    text``).  The edited version has its last half replaced from the next document in
    ascending ``doc_id``, which for the last one is the first.  Null ids come first; rows
    with the same id follow in the order of a hash of their text.  Null texts count as
    empty.  Other columns are not read.

    Rows are dealt out in ranges of ids, so that all but the last row of a partition
    meet the next one there.  The rows at the edges, two of each partition, are kept
    with their text and compared in a second, small step.
    """
    schema = f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, {RESULT}, edge int, place int, edge_text string"
    names = ["doc_id", *[c.strip().split(" ")[0] for c in RESULT.split(",")], "edge", "place", "edge_text"]

    def batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before, id_type = TaskContext.get().partitionId(), None, pa.int64()
        for found in batches:
            id_type = found.schema.field("doc_id").type
            rows = []
            for doc_id, text in zip(found.column("doc_id").to_pylist(), found.column("text").to_pylist()):
                text = text or ""
                own = fingerprint(text)
                if before is None:
                    rows.append((doc_id, None, None, own, None, None, None, FIRST, place, text))
                else:
                    rows.append((*_compared(*before, text, own), None, None, None))
                before = doc_id, text, own
            yield batch(rows, id_type)
        if before is not None:
            doc_id, text, own = before
            yield batch([(doc_id, None, None, own, None, None, None, LAST, place, text)], id_type)

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for found in batches:
            rows, id_type = [], found.schema.field("doc_id").type
            for row in found.select(["doc_id", "edge_text", "fingerprint", "edge"]).to_pylist():
                doc_id, text, own, edge = row.values()
                if edge == FIRST:
                    first = first or (text, own)
                    if last is not None:
                        rows.append((*_compared(*last, text, own), None, None, None))
                else:
                    last = doc_id, text, own
            yield batch(rows, id_type)
        if last is not None:
            yield batch([(*_compared(*last, *first), None, None, None)], id_type)

    ordered = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
    partitions = max(ordered.sparkSession.sparkContext.defaultParallelism, int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = ordered.repartitionByRange(partitions, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    compared = stored(ordered.mapInArrow(within_partition, schema))
    edges = compared.where("edge is not null").repartition(1).sortWithinPartitions("place", "edge")
    whole = compared.where("edge is null").unionByName(edges.mapInArrow(across_partitions, schema))
    return whole.drop("edge", "place", "edge_text")
