"""Remove lines that appear on many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.stored import stored

# HyperLogLog registers as a power of two, and the estimate's relative error with a wide safety margin.
SKETCH_BITS = 11
MARGIN = 0.12
# A line may stand in most texts, so its texts are dealt out over this many parts where lines meet the shared ones.
PARTS = 32


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _blank() -> Column:
    return F.xxhash64(F.lit(""))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines in ``lines`` (``line, site, text_key``) that two or more different texts and ``min_sites`` or more sites have.

    One HyperLogLog sketch per line merges across tasks.  Lines estimated near the
    threshold are settled by an exact distinct count, the others by the estimate.
    """
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("text_key").alias("one_text"), F.max("text_key").alias("other_text"))
        .where("one_text != other_text")
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1)
    )
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    # Repeated pairs go first: what is left of a line near the threshold is a row for each of its few sites.
    exact = (
        lines.select("line", "site")
        .distinct()
        .join(spread.where(~sure), "line", "left_semi")
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def without_boilerplate(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """``docs`` with the lines that ``min_sites`` or more sites share cut out of ``text``; all rows and columns stay.

    Lines are compared without white space at their ends; blank ones always stay.
    Every copy of a text counts for its own site.  A line that only exact copies of one
    text have stays, and so does a text that consists of shared lines alone: these are
    copied documents, not pages with boilerplate.  A null site counts as no site, and a
    null text stays null.
    """
    key = F.xxhash64(text)
    hashes = F.array_remove(F.array_distinct(F.transform(_lines(text), _line_hash)), _blank())
    texts = stored(docs.where(F.col(text).isNotNull()).select(key.alias("text_key"), F.col(site).cast("string").alias("site"), hashes.alias("lines")))
    lines = texts.select("text_key", "site", F.explode("lines").alias("line"))
    shared = widespread_lines(lines, min_sites)
    parted = lines.select("text_key", "line").distinct().withColumn("part", F.pmod(F.xxhash64("text_key"), F.lit(PARTS)))
    everywhere = shared.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<bigint>")).alias("part"))
    cuts = parted.join(everywhere, ["line", "part"]).groupBy("text_key").agg(F.collect_set("line").alias("cut"))
    # Which lines go depends on the text alone, so equal texts share one row here; the
    # columns are renamed because those of docs may have any name.
    cuts = cuts.toDF("_text_key_of_cut", "_cut_lines")
    kept = F.filter(_lines(text), lambda line: ~F.array_contains("_cut_lines", _line_hash(line)))
    whole = F.col("_cut_lines").isNull() | ~F.exists(kept, lambda line: _line_hash(line) != _blank())
    cleaned = F.when(whole, F.col(text)).otherwise(F.array_join(kept, "\n"))
    return docs.join(cuts, key == F.col("_text_key_of_cut"), "left").select(*[cleaned.alias(c) if c == text else docs[f"`{c}`"] for c in docs.columns])


def line_deduplicated(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``doc_id, text`` of every document without boilerplate lines."""
    return without_boilerplate(docs.select("doc_id", "text", "source"), min_sites).select("doc_id", "text")
