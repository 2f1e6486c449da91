"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from supplysentry.llm.components import connected_components
from supplysentry.llm.stored import stored

SEED = 42
BITS = 64
# Shingles hashed at a time, so that a very long text needs no more memory than a short one.
SHINGLES_AT_ONCE = 200_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text.

    Words are runs without ASCII white space, A-Z lower-cased.  Each shingle of
    ``shingle_words`` words votes with its XXH64; a bit is set when more than half
    of the votes set it.  A text with fewer words is one shingle, without words 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), SEED), "big", signed=True)
    count, ones = len(words) - shingle_words + 1, np.zeros(BITS, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        end = min(count, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + k : end + k] for k in range(shingle_words))))
        votes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(votes, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def simhash_column(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a bigint column (null counts as an empty text)."""

    @pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _mask(bits: range | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 2, blocks: int = 4, pairs_up_to: int = 64) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at ``max_distance`` or fewer differing bits (at most 2).

    ``fingerprints`` holds distinct values in column ``fingerprint``.  Cut into
    ``blocks`` blocks, two close values agree on all but ``max_distance`` of them, so
    values are joined on every choice of that many blocks and then verified.

    A bucket of more than ``pairs_up_to`` values is not paired up.  Its values are
    grouped by the values one bit away from them instead: two values differ in two
    bits or fewer exactly if they have such a neighbour in common.  Each of these
    groups is small and is linked as a star, so the links reach the same components
    while their number stays proportional to the bucket.
    """
    if not 0 <= max_distance <= 2 or blocks <= max_distance:
        raise ValueError("max_distance must be 0, 1 or 2, and blocks larger than it")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    spans = [range(lo, hi) for lo, hi in zip(edges, edges[1:])]
    agreeing = [[b for span in chosen for b in span] for chosen in combinations(spans, blocks - max_distance)]
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(_mask(bits))).alias("agreed")) for i, bits in enumerate(agreeing)])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.choice", "key.agreed")
    sizes = keyed.groupBy("choice", "agreed").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(keyed.join(sizes, ["choice", "agreed"]))

    small = buckets.where(F.col("size") <= pairs_up_to)
    left = small.select("choice", "agreed", F.col("fingerprint").alias("a"))
    right = small.select("choice", "agreed", F.col("fingerprint").alias("b"))
    paired = left.join(right, ["choice", "agreed"]).where("a < b").select("a", "b")

    flips = F.array(*[F.array(F.lit(0), *[F.lit(_mask([b])) for b in range(BITS) if b not in bits]) for bits in agreeing])
    middles = F.transform(F.element_at(flips, F.col("choice") + 1), lambda flip: value.bitwiseXOR(flip))
    near = (
        buckets.where(F.col("size") > pairs_up_to)
        .select("choice", "fingerprint", F.explode(middles).alias("middle"))
        .groupBy("choice", "middle")
        .agg(F.collect_set("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    centre = F.array_min("near") if max_distance == 2 else F.col("middle")
    stars = near.where(F.array_contains("near", centre)).select(centre.alias("a"), F.explode("near").alias("b")).where("a != b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return paired.unionByName(stars).where(differing <= max_distance).distinct()


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``fingerprint, root``: one common root for all fingerprints that links connect; unlinked ones are their own root."""
    distinct = stored(fingerprints.select("fingerprint").distinct())
    linked = connected_components(close_fingerprints(distinct, max_distance))
    return distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable over links between fingerprints
    at ``max_distance`` or fewer differing bits.  Null texts count as empty and,
    like texts without words, have fingerprint 0.  Repeated rows each get a row.  A
    row without an id keeps its fingerprint and gets its group's smallest id, or
    null when no row of the group has one.  Other columns are not read.
    """
    prints = stored(docs.select("doc_id", simhash_column("text", shingle_words).alias("fingerprint")))
    per_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    groups = stored(fingerprint_groups(per_print, max_distance).join(per_print, "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group, in the columns of ``docs``.

    The document with the smallest id stays (rows without an id only where the
    group has no other; repeated ids are told apart by their text).
    """
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    prints = stored(docs.select(row.alias("row"), simhash_column("text", shingle_words).alias("fingerprint")))
    groups = fingerprint_groups(prints, max_distance)
    order = F.struct(F.isnull("row.c%d" % columns.index("doc_id")), "row.c%d" % columns.index("doc_id"), F.xxhash64("row.c%d" % columns.index("text")))
    kept = prints.join(groups, "fingerprint").groupBy("root").agg(F.min_by("row", order).alias("row"))
    return kept.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)])
