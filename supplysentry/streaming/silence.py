"""Trial sites that stop recording visits, kept current while visit records arrive.

The state of a site is the list of days on which it had visits.  A late visit can
shorten, split or end a silence that was reported before; the site's silences are then
compared with the earlier ones, and what changed goes into a :class:`VersionedTable`,
where a replayed micro-batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from supplysentry.functions.dates import parse_iso_date, to_utc_datetime
from supplysentry.streaming.results import DELETED, VersionedTable

SILENCE_KEYS = ["site_number", "last_visit"]
SILENCE_SCHEMA = "site_number string, last_visit date, next_visit date, days_silent int"
EPOCH = dt.date(1970, 1, 1)


def silences(days: list[int], today: int, least_days: int) -> dict[int, int | None]:
    """The last day before each silence and the day after it, or None for one that goes on; days ascend."""
    following = [*days[1:], None]
    return {day: after for day, after in zip(days, following) if (today if after is None else after) - day >= least_days}


def silence_changes(visits: DataFrame, as_of, least_days: int = 30) -> DataFrame:
    """New, changed and deleted silences of each site, as its visits stream in."""
    today = (to_utc_datetime(as_of).date() - EPOCH).days
    day = F.unix_date(parse_iso_date(F.col("visit_date")))
    active = visits.select("site_number", day.alias("day")).where((F.col("day") <= today) & F.col("site_number").isNotNull())

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(state.get[0]) if state.exists else []
        days = sorted({*known, *(int(d) for batch in batches for d in batch["day"])})
        state.update((days,))
        before, now = silences(known, today, least_days), silences(days, today, least_days)
        date = lambda number: None if number is None else EPOCH + dt.timedelta(days=number)
        changed = [(key[0], date(d), date(after), (today if after is None else after) - d, False) for d, after in now.items() if d not in before or before[d] != after]
        changed += [(key[0], date(d), None, None, True) for d in before if d not in now]
        if changed:
            yield pd.DataFrame(changed, columns=["site_number", "last_visit", "next_visit", "days_silent", DELETED]).astype({"days_silent": "Int32"})

    return active.groupBy("site_number").applyInPandasWithState(update, f"{SILENCE_SCHEMA}, {DELETED} boolean", "days array<int>", "update", GroupStateTimeout.NoTimeout)


def run_silence_stream(spark: SparkSession, visits: DataFrame, root: str, as_of, least_days: int = 30) -> VersionedTable:
    """Process every available visit record into the table of silences under ``root``."""
    table = VersionedTable(spark, f"{root}/silences", SILENCE_KEYS, SILENCE_SCHEMA)
    changes = silence_changes(visits, as_of, least_days).writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
    changes.foreachBatch(lambda batch, batch_id: table.write(batch, batch_id)).trigger(availableNow=True).start().awaitTermination()
    return table
