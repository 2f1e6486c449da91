"""Approximate nearest neighbours by inner product: neighbour graphs by NN-descent, searched greedily.

Vectors are dealt at random into shards that one task can hold.  Each shard has a graph of
its own, every query is searched in all of them, and the best answers of all shards are kept.
So vectors move between machines a few times only, however many steps a descent or search takes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplysentry.llm.stored import written

# Neighbours that each node keeps.
NEIGHBOURS = 24
# Shards hold about SHARD vectors.  Where that takes more than SHARDS of them, they grow up to MOST_IN_SHARD first.
SHARD = 4096
SHARDS = 24
MOST_IN_SHARD = 32_768
# For the first, rough graph, vectors are compared in cells of about this size, in so many different groupings of them all.
CELL = 128
GROUPINGS = 4
PER_GROUPING = 8
# Descent ends when fewer than this share of all neighbours changed in a step.
SETTLED = 0.03
MOST_STEPS = 10
# A search in a shard of up to SHARD vectors keeps this many best nodes, and follows a quarter of them in each step.
# In more vectors, it keeps more of them, by the square root of their number.
KEPT = 96
# Nodes that every search is compared with first, a quarter of them the longest vectors, and how many of these it starts from.
ENTRIES = 512
STARTS = 16
# Nodes, or queries, whose neighbours are compared at once.
AT_ONCE = 256
# Queries that one task searches in a shard.
QUERIES = 50_000


@dataclass
class Graph:
    """``nodes``: one row per different vector (``shard, place, node, ids, vector, near``); ``near`` has places in the shard, best first.

    ``shards``: their number; ``longest``: the length of the longest vector.
    """

    nodes: DataFrame
    shards: int
    longest: float

    @property
    def lists(self) -> DataFrame:
        """``node, near``: the neighbours of every node, each with its number as ``other``."""
        edges = self.nodes.select("shard", "node", F.posexplode("near").alias("rank", "place"))
        others = self.nodes.select("shard", "place", F.col("node").alias("other"))
        near = F.array_sort(F.collect_list(F.struct("rank", "other")))
        return edges.join(others, ["shard", "place"]).groupBy("node").agg(near.alias("near"))


def inner_product(a: Column | str, b: Column | str) -> Column:
    """Inner product of two array columns in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows with an id and a vector that is not zero and holds only finite numbers.

    Where vectors have different lengths, numbers that one of them lacks count as 0.
    """
    v = F.col("embedding")
    fine = ~F.exists(v, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("vector"))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        lacking = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")).cast(rows.schema["vector"].dataType)
        rows = rows.withColumn("vector", F.concat("vector", lacking))
    return rows


def _nodes(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """``node, ids, vector``: one node for each different vector, with its smallest ids (enough for any answer)."""
    # The same id may stand for several vectors, so the node's number depends on the vector.
    numbered = vectors.withColumn("node", F.xxhash64("vector"))
    # A vector may occur very often: the rank drops most of its ids before they are moved.
    rank = F.dense_rank().over(Window.partitionBy("node", "vector").orderBy("vec_id"))
    smallest = numbered.withColumn("rank", rank).where(F.col("rank") <= ids_kept)
    return smallest.groupBy("node", "vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    """A column of arrays of equal length."""
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(node: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best :data:`NEIGHBOURS` of every node, best first: their places (-1 where there are fewer), scores and whether they are new.

    Of equal pairs the first counts.
    """
    first = np.unique(node * size + other, return_index=True)[1]
    first = first[np.lexsort((-score[first], node[first]))]
    node = node[first]
    rank = np.arange(len(node)) - np.searchsorted(node, node)
    first, node, rank = (x[rank < NEIGHBOURS] for x in (first, node, rank))
    near, scores, new = np.full((size, NEIGHBOURS), -1), np.full((size, NEIGHBOURS), -np.inf, np.float32), np.zeros((size, NEIGHBOURS), bool)
    near[node, rank], scores[node, rank], new[node, rank] = other[first], score[first], fresh[first]
    return near, scores, new


def _first_lists(points: np.ndarray, cell_size: int, groupings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare points that lie on the same sides of some random planes, for several sets of planes."""
    rng, size = np.random.default_rng(7), len(points)
    planes = max(0, math.ceil(math.log2(size / cell_size)))
    groupings, kept = (groupings, PER_GROUPING) if planes else (1, NEIGHBOURS)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for _ in range(groupings):
        sides = points @ rng.standard_normal((points.shape[1], planes)).astype(np.float32) > 0
        order = np.lexsort((rng.random(size), sides @ (1 << np.arange(planes, dtype=np.int64))))
        for cell in np.array_split(order, math.ceil(size / cell_size)):
            scores = points[cell] @ points[cell].T
            np.fill_diagonal(scores, -np.inf)
            most = min(kept, len(cell) - 1)
            if most:
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                found.append((np.repeat(cell, most), cell[best.ravel()], np.take_along_axis(scores, best, 1).ravel()))
    node, other, score = map(np.concatenate, zip(*found))
    return _best(node, other, score, np.ones(len(node), bool), size)


def descend(points: np.ndarray, cell_size: int, groupings: int, most_steps: int) -> np.ndarray:
    """Places of the nearest neighbours of each of some points of length 1, best first; -1 where there are fewer.

    Each step compares the neighbours of every node with one another, as neighbours of a
    neighbour are likely to be near.  A node takes part for the nodes in its list and for
    as many of those that list it.  Its list then keeps the best of all it met.
    """
    size = len(points)
    near, scores, fresh = _first_lists(points, cell_size, groupings)
    for _ in range(most_steps):
        node, rank = np.nonzero(near >= 0)
        known = node, near[node, rank], scores[node, rank]
        back, _, back_fresh = _best(known[1], node, known[2], fresh[node, rank], size)
        back[(back[:, :, None] == near[:, None, :]).any(2)] = -1
        members, new = np.concatenate([near, back], 1), np.concatenate([fresh, back_fresh], 1)
        worst = scores[:, -1]
        met = [(*known, np.zeros(len(node), bool))]
        for start in range(0, size, AT_ONCE):
            some, is_new = members[start : start + AT_ONCE], new[start : start + AT_ONCE]
            vectors = points[some]
            products = vectors @ vectors.transpose(0, 2, 1)
            there = some >= 0
            # Two neighbours are compared only if one of them is new to the node.
            useful = (is_new[:, :, None] | is_new[:, None, :]) & there[:, :, None] & there[:, None, :] & (some[:, :, None] != some[:, None, :])
            of, a, b = np.nonzero(useful & (products > worst[some][:, :, None]))
            met.append((some[of, a], some[of, b], products[of, a, b], np.ones(len(of), bool)))
        near, scores, fresh = _best(*map(np.concatenate, zip(*met)), size)
        if fresh.sum() <= SETTLED * fresh.size:
            break
    return near


def build_graph(vectors: DataFrame, ids_kept: int) -> Graph:
    """Neighbour graphs of all different vectors in ``vectors`` (:func:`usable`), one for each shard."""
    count, square = vectors.agg(F.count("*"), F.max(inner_product("vector", "vector"))).first()
    shards = max(1, min(math.ceil(count / SHARD), SHARDS), math.ceil(count / MOST_IN_SHARD))
    longest = math.sqrt(square or 1.0)
    settings = CELL, GROUPINGS, MOST_STEPS
    nodes = _nodes(vectors, ids_kept).withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))

    def linked(shard: pa.Table) -> pa.Table:
        # One more number gives all points length 1, so that the nearest points are those with the largest inner product.
        scaled = _matrix(shard, "vector").astype(np.float64) / longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1, keepdims=True)))
        near = descend(np.hstack([scaled, rest]).astype(np.float32), *settings)
        near = pa.ListArray.from_arrays(np.append(0, np.cumsum((near >= 0).sum(1))).astype(np.int32), pa.array(near[near >= 0], pa.int32()))
        return shard.append_column("place", pa.array(np.arange(len(shard)), pa.int32())).append_column("near", near)

    columns = StructType([*nodes.schema, *StructType.fromDDL("place int, near array<int>")])
    dealt = nodes.repartition(4 * shards, "shard")
    return Graph(written(dealt.groupBy("shard").applyInArrow(linked, columns)), shards, longest)


def _entries(vectors: np.ndarray) -> np.ndarray:
    """Places at which searches may start.

    The longest vectors are among them, as they have large inner products with many others
    and may lie far from these in the graph.
    """
    by_length = np.argsort(-np.square(vectors).sum(1), kind="stable")
    others = np.random.default_rng(5).permutation(by_length[ENTRIES // 4 :])
    return np.concatenate([by_length[: ENTRIES // 4], others[: ENTRIES - ENTRIES // 4]])


def follow(vectors: np.ndarray, near: np.ndarray, asked: np.ndarray, entries: np.ndarray, kept: int) -> np.ndarray:
    """The ``kept`` best places that greedy search finds for each row of ``asked``, in any order.

    The search begins at the best entries and follows the neighbours of the best nodes so
    far until none of these is left to follow.  The last row of ``vectors`` and ``near``
    stands for no node, in the answers as well.
    """
    none, row = len(vectors) - 1, np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), none + 1), bool)
    places, scores = np.full((len(asked), kept), none), np.full((len(asked), kept), -np.inf, np.float32)
    first = asked @ vectors[entries].T
    starts = np.argsort(-first, axis=1)[:, :STARTS]
    places[:, : starts.shape[1]], scores[:, : starts.shape[1]] = entries[starts], np.take_along_axis(first, starts, 1)
    seen[row, places] = True
    is_open = places != none
    while is_open.any():
        best = np.argpartition(-np.where(is_open, scores, -np.inf), kept // 4, axis=1)[:, : kept // 4]
        chosen = np.where(np.take_along_axis(is_open, best, 1), np.take_along_axis(places, best, 1), none)
        np.put_along_axis(is_open, best, False, 1)
        reached = near[chosen].reshape(len(asked), -1)
        reached = np.sort(np.where(seen[row, reached], none, reached), axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = none
        seen[row, reached] = True
        reached = np.sort(reached, axis=1)[:, : (reached != none).sum(1).max()]
        products = np.where(reached == none, -np.inf, (vectors[reached] @ asked[:, :, None])[:, :, 0])
        places, scores, is_open = (np.concatenate(pair, 1) for pair in ((places, reached), (scores, products), (is_open, reached != none)))
        best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
        places, scores, is_open = (np.take_along_axis(x, best, 1) for x in (places, scores, is_open))
    return places


def search(graph: Graph, queries: DataFrame, count: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest ids that greedy search finds for each query.

    ``queries`` has ``query_id, vector``.  A query's own id is no answer.  Equal scores go
    by the smaller id.
    """
    longest, names = graph.longest, ["query_id", "query", "scores", "ids"]

    def searched(shard: pa.Table, asked: pa.Table) -> pa.Table:
        query_ids, results = asked.column("query_id").to_numpy(), []
        if len(shard) and len(asked):
            shard = shard.sort_by("place")
            exact, wanted = _matrix(shard, "vector"), _matrix(asked, "vector")
            vectors = np.vstack([exact / longest, np.zeros((1, exact.shape[1]))]).astype(np.float32)
            lists = shard.column("near").combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            near = np.full((len(vectors), NEIGHBOURS), len(shard))
            near[:-1][np.arange(NEIGHBOURS) < sizes[:, None]] = lists.flatten().to_numpy()
            ids, entries = shard.column("ids").to_pylist(), _entries(vectors[:-1])
            kept = max(KEPT, 4 * count, math.ceil(KEPT * math.sqrt(len(shard) / SHARD)))
            for start in range(0, len(asked), AT_ONCE):
                some = wanted[start : start + AT_ONCE].astype(np.float64)
                unit = (some / np.linalg.norm(some, axis=1, keepdims=True)).astype(np.float32)
                places = follow(vectors, near, unit, entries, kept)
                scores = np.zeros(places.shape)
                for i in range(exact.shape[1]):  # in the order of the numbers, as a plain sum adds them up
                    scores += np.append(exact[:, i], 0).astype(np.float64)[places] * some[:, i, None]
                for own, at, values in zip(query_ids[start:], places.tolist(), scores.tolist()):
                    rows = sorted((-s, i) for p, s in zip(at, values) if p < len(ids) for i in ids[p] if i != own)
                    results.append(rows[:count])
        else:
            results = [[] for _ in query_ids]
        columns = [[[-s for s, _ in rows] for rows in results], [[i for _, i in rows] for rows in results]]
        arrays = [pa.array(c, pa.list_(t)) for c, t in zip(columns, (pa.float64(), pa.int64()))]
        return pa.Table.from_arrays([asked.column("query_id"), asked.column("query"), *arrays], names=names)

    # Many queries are dealt out in blocks, so that no task holds them all.
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    asked = queries.distinct().withColumn("query", F.xxhash64("query_id", "vector"))
    asked = asked.withColumn("block", F.pmod("query", F.lit(blocks)).cast("int")).withColumn("shard", every(graph.shards))
    nodes = graph.nodes.drop("node").withColumn("block", every(blocks))
    dealt = [side.repartition(4 * graph.shards * blocks, "shard", "block").groupBy("shard", "block") for side in (nodes, asked)]
    found = dealt[0].cogroup(dealt[1]).applyInArrow(searched, "query_id bigint, query bigint, scores array<double>, ids array<bigint>")

    merged = found.groupBy("query_id", "query").agg(F.collect_list(F.struct("scores", "ids")).alias("found"))
    rows = F.flatten(F.transform("found", lambda f: F.zip_with(f["scores"], f["ids"], lambda s, i: F.struct((-s).alias("below"), i.alias("vec_id")))))
    best = merged.select("query_id", F.posexplode(F.slice(F.array_sort(rows), 1, count)).alias("place", "row"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", (-F.col("row.below")).alias("score"))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest other rows for every row of ``vectors`` (``vec_id, embedding``) that ``is_query`` picks.

    Vectors may differ in length.  Rows without an id or a usable vector (see
    :func:`usable`) take no part, and repeated rows count once.  Other columns are not read.
    """
    rows = usable(vectors)
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    return search(build_graph(rows, count + 1), queries, count)
