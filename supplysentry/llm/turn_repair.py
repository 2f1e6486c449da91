"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

The turns of a conversation are aligned to the role pattern ``(s?(ua)+)?`` at the least
cost.  Keeping a turn is free, giving it another role or inserting an empty one costs 3,
deleting it 4; blank turns and repeated ones must go, and a cut-off turn that stays costs 3 more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
WHITE = " \t\n\v\f\r"
NEVER = 1 << 30
# Conversations that are handed on together.
AT_ONCE = 2000


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else None)
        seen.add(turn)
    return faults


class Alignment:
    """Wagner-Fischer tables for a conversation against the pattern at every feasible length.

    All patterns end alike, in ``...uaua``, so the tables run from the end: ``costs[i][k]``
    is what it takes to turn the turns from ``i`` on into the last ``k`` roles, and row 0
    holds the cost of every length.  Only a band around the diagonal is filled: a repair
    known from the start, the incumbent, costs so much that whatever lies further off,
    each step away being an insertion or a deletion, can't be cheaper.
    """

    def __init__(self, initials: list[str], faults: list[str | None]):
        self.initials, self.count = initials, len(initials)
        self.must_go = [f in ("blank", "duplicate") for f in faults]
        self.extra = [CUT_OFF * (f == "truncated") for f in faults]
        incumbent = self._incumbent()
        self.below, above = incumbent // DELETE, incumbent // INSERT
        self.places = np.arange(self.below + above + 1)
        roles_left = self.places - self.below  # for no turn left
        row = np.where(roles_left < 0, NEVER, INSERT * roles_left).astype(np.int32)
        self.rows = [row]
        for i in reversed(range(self.count)):
            roles_left = roles_left + 1
            following = np.append(row[1:], NEVER) + DELETE
            if not self.must_go[i]:
                # An even number of roles left begins with a user's.
                change = np.where(roles_left % 2 == 0, REROLE * (initials[i] != "u"), REROLE * (initials[i] != "a"))
                following = np.minimum(following, row + change + self.extra[i])
            following = np.where(roles_left < 0, NEVER, following)
            row = (np.minimum.accumulate(following - INSERT * self.places) + INSERT * self.places).clip(max=NEVER).astype(np.int32)
            self.rows.append(row)
        self.rows.reverse()

    def _incumbent(self) -> int:
        """Cost of keeping all turns that may stay, in turn from the user on, and of one more if their number is odd."""
        staying = [i for i in range(self.count) if not self.must_go[i]]
        wrong = sum(self.initials[i] != "ua"[place % 2] for place, i in enumerate(staying))
        return DELETE * (self.count - len(staying)) + sum(self.extra[i] for i in staying) + REROLE * wrong + INSERT * (len(staying) % 2)

    def cost(self, i: int, k: int) -> int:
        """Least cost of turning the turns from ``i`` on into the last ``k`` roles, where it lies in the band."""
        place = k - (self.count - i) + self.below
        return int(self.rows[i][place]) if k >= 0 and 0 <= place < len(self.places) else NEVER

    def audit(self, i: int, k: int) -> str:
        """Of the cheapest edits from ``i`` on to the last ``k`` roles, the first in alphabetical order."""
        edits = []
        while i < self.count or k:
            cost = self.cost(i, k)
            if i < self.count and cost == DELETE + self.cost(i + 1, k):
                edits.append("D")
                i += 1
            elif k and cost == INSERT + self.cost(i, k - 1):
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if self.initials[i] == "au"[k % 2 == 0] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)

    def best(self) -> tuple[int, str]:
        """The least cost over all lengths, and the first of the audits that reach it."""
        lengths = lambda i, least: (k for k in range(max(least, self.count - i - self.below) + 1 & ~1, self.count - i - self.below + len(self.places), 2))
        found = [(self.cost(0, k), 0, k, "") for k in lengths(0, 0)]
        for i, initial in enumerate(self.initials):  # the system turn, with all before it deleted
            if initial == "s" and not self.must_go[i] and DELETE * i <= min(f[0] for f in found):
                found += [(DELETE * i + self.extra[i] + self.cost(i + 1, k), i + 1, k, "D" * i + "K") for k in lengths(i + 1, 2)]
        least = min(f[0] for f in found)
        return least, min(begun + self.audit(i, k) for cost, i, k, begun in found if cost == least)


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits: K keeps, R gives another role, D deletes, I inserts an empty turn."""
    left, result = iter(turns), []
    number = sum(edit != "D" for edit in audit)
    for edit in audit:
        turn = next(left) if edit != "I" else ("", "")
        if edit != "D":
            result.append(turn if edit == "K" else (ROLES["au"[number % 2 == 0]], turn[1]))
            number -= 1
    return result


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """What is wrong with one conversation, the cheapest edits, and its turns after them."""
    faults, initials = _faults(turns), [role[:1] for role, _ in turns]
    cost, audit = Alignment(initials, faults).best()
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in repaired(turns, audit)],
    }


RESULT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, turns array<struct<role:string,text:string>>"


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` (``conv_id, turn, role, text``): faults, edits and repaired turns.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns``.
    Turns go by ``turn``, nulls first, and equal numbers by role and text.  A null role or
    text counts as one space, so that such a turn is blank or gets a new role; a null
    ``conv_id`` is a conversation of its own.  Conversations lie one after the other in a
    task, which holds one at a time; its memory is the turns times the band that its faults need.
    """
    ids = conversations.schema["conv_id"]
    filled = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    results = StructType.fromDDL(RESULT)
    schema = StructType([StructField("conv_id", ids.dataType), *results])
    arrow = to_arrow_schema(schema)

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            numbers, turns = [], []
            for _, number, role, text in group:
                numbers.append(number)
                turns.append((role, text))
            found.append({"conv_id": conv_id, **repair(numbers, turns)})
            if len(found) >= AT_ONCE:
                yield pa.RecordBatch.from_pylist(found, arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, arrow)

    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(repairs, schema)


def repair_report(conversations: DataFrame, all_conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired turns for every ``conv_id`` of ``all_conversations``.

    Those without any turn in ``conversations`` have zeros, no edits and the digest of no text.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
    ids = all_conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    texts = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return joined.select(F.col("id").alias("conv_id"), *counts, *texts)
