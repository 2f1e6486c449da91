"""Rebuild conversations from messages that quote one another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplysentry.llm.stored import stored

# Any number of ">" in front of a line, with or without spaces between them, tells its quote level.
MARKERS = r"^(?:[ \t]*>)+"
ONE_MARKER = r"^[ \t]*> ?"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKERS, 0), "[^>]", ""))


def _lines_at(lines: Column, level: Column) -> Column:
    """The lines at one quote level, without their markers."""
    at = F.filter(lines, lambda line: _level(line) == level)
    return F.array_join(F.transform(at, lambda line: F.regexp_replace(line, MARKERS + " ?", "")), "\n")


def _normalised(text: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(text, r"\s+", " ")))


def _passages(text: Column, level: Column) -> Column:
    """The whole text and its paragraphs as hashes of their normalised form; blank ones are left out.

    They rank by level and then by length, as a long passage tells more than a greeting.
    """
    parts = F.array_distinct(F.transform(F.concat(F.array(text), F.split(text, r"\n\s*\n")), _normalised))
    return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.struct((level * F.lit(1 << 32) - F.length(p)).alias("rank"), F.xxhash64(p).alias("hash")))


def unquoted_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id`` with its own ``text`` and the hashes it is known by and refers to.

    ``own`` are the hashes of its text, ``quoted`` those of the quoted passages with their
    ``rank``, the most telling lowest.  Rank 0 stands for a whole message with all that it quotes itself.
    """
    once = messages.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("full"))
    lines = F.split("full", r"\r?\n")
    rows = once.withColumn("lines", lines).withColumn("levels", F.coalesce(F.array_max(F.transform("lines", _level)), F.lit(0)))
    text = F.btrim(_lines_at(F.col("lines"), F.lit(0)), F.lit(" \t\n"))
    inner = F.array_join(F.transform(F.filter("lines", lambda line: _level(line) > 0), lambda line: F.regexp_replace(line, ONE_MARKER, "")), "\n")
    whole = lambda t: F.filter(F.array(F.struct(F.lit(0).cast("bigint").alias("rank"), F.xxhash64(F.lit("whole"), _normalised(t)).alias("hash"))), lambda _: _normalised(t) != "")
    levels = F.filter(F.sequence(F.lit(0), F.col("levels")), lambda level: level > 0)
    quoted = F.flatten(F.transform(levels, lambda level: _passages(_lines_at(F.col("lines"), level), level)))
    return rows.select(
        "message_id",
        text.alias("text"),
        F.concat(whole(F.col("full")), _passages(text, F.lit(1))).getField("hash").alias("own"),
        F.concat(whole(inner), quoted).alias("quoted"),
    )


def _latest_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each quote the last original before it, from one partition of ``hash, message_id, rank`` in order.

    Originals have no rank.  Quotes of the partition's first hash that come before any
    original keep their ``place``, as earlier partitions may have one.  The last row, without
    a message, tells the partition's last original.
    """
    place, first, last = TaskContext.get().partitionId(), None, None

    def batch(rows: pa.Table, parents: pa.Array | pa.ChunkedArray, at: int | None) -> pa.RecordBatch:
        places = pa.array([at] * rows.num_rows, pa.int32())
        columns = [rows["message_id"], rows["rank"], rows["hash"], parents, places]
        return pa.table(columns, names=["message_id", "rank", "hash", "parent_id", "place"]).combine_chunks()

    for found in batches:
        if not found.num_rows:
            continue
        rows = pa.Table.from_batches([found] if last is None else [last, found]).combine_chunks()
        hashes, original = rows["hash"].to_numpy(), rows["rank"].is_null().to_numpy()
        first = hashes[0] if first is None else first
        before = np.maximum.accumulate(np.where(original, np.arange(len(hashes)), -1))
        known = (before >= 0) & (hashes[before] == hashes)
        answered, unknown = np.flatnonzero(~original & known), np.flatnonzero(~original & ~known & (hashes == first))
        yield from batch(rows.take(answered), rows["message_id"].take(before[answered]), None).to_batches()
        yield from batch(some := rows.take(unknown), pa.nulls(len(unknown), some["message_id"].type), place).to_batches()
        if before[-1] >= 0:
            last = rows.slice(before[-1], 1).to_batches()[0]
    if last is not None:
        end = pa.Table.from_batches([last])
        nobody = end.set_column(end.column_names.index("message_id"), "message_id", pa.nulls(1, end["message_id"].type))
        yield from batch(nobody, end["message_id"], place).to_batches()


def _parents(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id``: the earlier message that each one answers, where a quote tells."""
    # Of several messages with the same passage the latest before the quote counts.  Originals and
    # quotes lie in one order, dealt out in ranges, so a common phrase makes no pairs and no large task.
    originals = messages.select(F.explode("own").alias("hash"), "message_id", F.lit(None).cast("bigint").alias("rank"))
    quotes = messages.select(F.explode("quoted").alias("p"), "message_id").select("p.hash", "message_id", "p.rank")
    ordered = originals.unionByName(quotes).repartitionByRange("hash", "message_id").sortWithinPartitions("hash", "message_id", F.asc_nulls_last("rank"))
    id_type = messages.schema["message_id"].dataType.simpleString()
    found = stored(ordered.mapInArrow(_latest_originals, f"message_id {id_type}, rank bigint, hash bigint, parent_id {id_type}, place int"))
    # At most two rows for each partition: its first hash and its last original.
    edges = found.where("place is not null").groupBy("hash", "place").agg(F.max("parent_id").alias("last"))
    earlier = Window.partitionBy("hash").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    carried = edges.select("hash", "place", F.max("last").over(earlier).alias("parent_id")).where("parent_id is not null")
    later = found.where("place is not null and message_id is not null").drop("parent_id").join(F.broadcast(carried), ["hash", "place"])
    answers = found.where("place is null").select("message_id", "rank", "parent_id").unionByName(later.select("message_id", "rank", "parent_id"))
    return answers.groupBy("message_id").agg(F.min_by("parent_id", F.struct("rank", -F.col("parent_id"))).alias("parent_id"))


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, text`` for every message of ``messages`` (``message_id, text``).

    A message answers the one whose words it quotes at the lowest level that is found
    among the messages with smaller ids; of several with the same words, the latest.  ``conversation_id`` is the message that began
    it all and ``depth`` the number of answers since; ordered by both and ``message_id``, a
    conversation reads in reply order.  ``text`` is free of quotes.

    A message without a quote that is found begins a conversation.  Rows with the same
    id count once (with the smallest text), null texts as empty, and rows without an id
    are left out.  Other columns are not read.
    """
    parsed = stored(unquoted_messages(messages))
    linked = stored(parsed.select("message_id", "text").join(_parents(parsed), "message_id", "left"))
    # Each step doubles how far up a message looks, until all look at the first one.  Those that do
    # are not joined again, as they may be very many.
    first = F.col("parent_id").isNull()
    up = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), (~first).cast("bigint").alias("depth"), first.alias("done"))
    while not (climbing := up.where("not done")).isEmpty():
        higher = up.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("arrived"))
        climbed = climbing.join(higher, "top").select("message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("arrived").alias("done"))
        up = stored(up.where("done").unionByName(climbed))
    return linked.join(up, "message_id").select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
