"""Mix documents to target amounts of words per source by entropy balancing."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplysentry.llm.stored import stored

# Documents rounded together; a large source is split into several such groups.
ROUNDED_TOGETHER = 2000


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets_by_weight(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, size, target`` from ``source, size``: what each source should give to the mix.

    Sources by code point, null last, take the ``weights`` in turn and share
    ``total_share`` of all words.  No source gives more than ``most`` times its size;
    what it can't give goes to the others by weight.

    Then a source gives ``min(most * size, level * weight)`` for one common level.  With
    the sources in the order in which they reach their limit, that level is the
    largest of those found by assuming that the first 0, 1, 2, ... are at theirs.
    The table has one row per source.
    """
    place = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(place) - 1) % len(weights) + 1)
    rows = sources.withColumn("weight", turn).withColumn("limit", F.lit(most) * F.col("size"))
    full = F.sum("limit").over(filling) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    rows = rows.withColumn("level", (total_share * F.sum("size").over(everything) - full) / open_weight)
    return rows.select("source", "size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def entropy_balanced_rates(sizes: DataFrame, targets: DataFrame, most: float = 2.0, tolerance: float = 1e-6, max_steps: int = 100) -> DataFrame:
    """Add ``rate``, how often the mix takes a document, to ``source, size, documents``, with ``source_size`` and ``target``.

    Among all rates that meet the targets, these stay closest to taking every document
    once, in relative entropy.  They have the form ``exp(multiplier * size)``, at most
    ``most``, with one multiplier per source: long documents are tilted most.  Newton steps
    solve the convex dual.  Gradient and curvature are sums over all documents, where those
    of one source and size count together; a step that leaves the range known to hold the
    solution halves that range instead.  Raises an error if a source is still off its
    target by more than ``tolerance`` of its size after ``max_steps``.
    """
    # Sizes are scaled so that a source's words have 1 on average; sources at their limit need no solution.
    square = sizes.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("documents") * F.pow("size", F.lit(2))).alias("square"))
    known = targets.join(square, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("size").alias("source_size"), "target", (F.col("size") / F.greatest("square", F.lit(1.0))).alias("scale"), (F.col("target") >= most * F.col("size") * (1 - 1e-9)).alias("full")
    )
    start = F.when(F.col("full"), 0.0).otherwise(F.ln(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-9))))
    found = stored(known.select("*", start.alias("multiplier"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), F.lit(False).alias("done")))

    scaled = F.col("size") * F.col("scale")
    tilted = F.exp(F.least(F.col("multiplier") * scaled, F.lit(50.0)))
    rate = F.when(F.col("full") & (F.col("size") > 0), F.lit(most)).otherwise(F.least(tilted, F.lit(most)))
    exact = lambda value: F.sum(value.cast("decimal(38,9)")).cast("double")  # the same in whatever order it is added up
    words = F.col("documents") * F.col("size")
    for _ in range(max_steps):
        rated = sizes.join(found.where("not full and not done"), F.col("source").eqNullSafe(F.col("of")))
        sums = rated.groupBy("of").agg(exact(words * rate).alias("taken"), exact(F.when(rate < most, words * scaled * rate).otherwise(0.0)).alias("slope"))
        sums = found.join(sums.withColumnRenamed("of", "same"), F.col("of").eqNullSafe(F.col("same")), "left").withColumn("gap", F.col("taken") - F.col("target"))
        low = F.when(F.col("gap") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("gap") > 0, F.col("multiplier")).otherwise(F.col("high"))
        bounded = sums.withColumns({"low": low, "high": high, "step": F.col("multiplier") - F.try_divide("gap", "slope")})
        wider = 2 * F.col("multiplier") - F.signum("gap")
        halved = F.when((F.col("low") > -math.inf) & (F.col("high") < math.inf), (F.col("low") + F.col("high")) / 2).otherwise(wider)
        following = F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step")).otherwise(halved)
        done = F.col("full") | F.col("done") | (F.abs("gap") <= tolerance * F.col("source_size"))
        found = stored(bounded.withColumn("done", done).withColumn("multiplier", F.when(F.col("done"), F.col("multiplier")).otherwise(following)).select(*found.columns))
        if found.where("not done").isEmpty():
            break
    else:
        raise ArithmeticError(f"the rates of some sources did not meet their targets within {max_steps} steps")
    return sizes.join(found, F.col("source").eqNullSafe(F.col("of"))).select(*sizes.columns, "source_size", "target", rate.alias("rate"))


def _round_copies(docs: pd.DataFrame) -> pd.DataFrame:
    """Round each document's rate up or down so that the words taken keep up with the sum of the rates.

    From the largest document to the smallest, so that small ones settle the rest.
    """
    docs = docs.assign(words=docs["size"] * docs["rows"]).sort_values(["words", "doc_id"], ascending=[False, True], na_position="last")
    behind, copies = 0.0, []
    for words, rate in zip(docs["words"].tolist(), docs["rate"].tolist()):
        low = math.floor(rate + 1e-9)
        behind += rate * words
        up = behind - low * words > words / 2 if words else rate - low >= 0.5
        count = low + (up and rate - low > 1e-9)
        behind -= count * words
        copies.append(count)
    return docs.assign(copies=copies).drop(columns="words")


def mixed_copies(docs: DataFrame, most: float = 2.0) -> DataFrame:
    """How many copies of each document the mix takes: ``doc_id, source, size, rows, source_size, target, rate, copies``.

    ``docs`` has ``doc_id, text, source``.  Rows with the same id, source and size are
    one row here, ``rows`` of them, and get equally many copies.  Documents without
    words count towards no target and are kept once.
    """
    documents = docs.select("doc_id", "source", word_count("text").alias("size")).groupBy("source", "doc_id", "size")
    documents = stored(documents.agg(F.count("*").alias("rows")))
    sizes = stored(documents.groupBy("source", "size").agg(F.sum("rows").alias("documents")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("size"))
    rates = entropy_balanced_rates(sizes, targets_by_weight(sources, most=most), most)
    groups = sizes.groupBy(F.col("source").alias("of")).agg(F.ceil(F.sum("documents") / ROUNDED_TOGETHER).alias("groups"))
    rates = rates.join(groups, F.col("source").eqNullSafe(F.col("of")))
    # Joined by size as well, a large source is no single task.
    rates = rates.select(F.col("source").alias("from"), F.col("size").alias("sized"), "source_size", "target", "rate", "groups")
    rated = documents.join(rates, F.col("source").eqNullSafe(F.col("from")) & (F.col("size") == F.col("sized")))
    grouped = rated.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("groups"))).groupBy("source", "part")
    columns = ["doc_id", "source", "size", "rows", "source_size", "target", "rate"]
    schema = rated.select(*columns, F.lit(0).cast("bigint").alias("copies")).schema
    return grouped.applyInPandas(lambda group: _round_copies(group[columns]), schema)


def mix(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row: the words it has and the words the mix takes of it."""
    row = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    return mixed_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), row.alias("row")).drop("row")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's target asks, in the columns of ``docs``."""
    copies = mixed_copies(docs).where("copies > 0").select("doc_id", "source", "size", "copies")
    # As one column, the rows can't clash with names used here.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), word_count("text").alias("words"))
    same = F.col("doc.doc_id").eqNullSafe(copies["doc_id"]) & F.col("doc.source").eqNullSafe(copies["source"]) & (F.col("words") == copies["size"])
    return rows.join(copies, same).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
