"""Date and time helpers.

All of them work on instants (``TimestampType``) and calendar dates
(``DateType``) through epoch arithmetic, so their results do not depend on the
session time zone.  ``as_of`` is always an explicit instant that replaces the
wall clock, either a literal or a column (so one plan can evaluate many runs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

# Strict ISO calendar-date text, the only form the extracts are meant to carry.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_utc_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Turn a datetime, date or ISO text into an aware UTC ``datetime``.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_of_column(as_of: Column | dt.datetime | dt.date | str) -> Column:
    """The run instant as a ``TimestampType`` column."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(to_utc_datetime(as_of))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for longs."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def date_start_micros(day: Column) -> Column:
    """Microseconds since the epoch of a date at 00:00 UTC."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def parse_iso_date(text: Column) -> Column:
    """Lenient parse: the date when ``text`` is exactly a valid yyyy-MM-dd date, else NULL.

    Any other text (``unknown``, ``TBD``, blanks, day-first forms, impossible
    dates) gives NULL; the result of a row never depends on other rows.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_iso_date_strict(text: Column, what: str = "date") -> Column:
    """Strict parse: NULL stays NULL, anything but a valid yyyy-MM-dd date fails the job."""
    message = F.concat(F.lit(f"invalid {what}, expected yyyy-MM-dd: "), text)
    return F.when(text.isNotNull(), F.coalesce(parse_iso_date(text), F.raise_error(message)).cast("date"))


def month_key(day: Column) -> Column:
    """Calendar month of a date as yyyy-MM text."""
    return F.date_format(day, "yyyy-MM")


def days_until(day: Column, as_of: Column) -> Column:
    """Whole days from ``as_of`` to ``day`` at 00:00 UTC, rounded down.

    At 08:00 a date equal to today's gives -1.
    """
    return floor_div(date_start_micros(day) - F.unix_micros(as_of), MICROS_PER_DAY).cast("int")


def lookback_cutoff(as_of: Column, months: int) -> Column:
    """``as_of``'s UTC date minus whole calendar months, clamped to month end."""
    return F.add_months(utc_date(as_of), -months)


def add_weeks_date(as_of: Column, weeks: Column) -> Column:
    """UTC date of ``as_of`` plus a fractional number of weeks.

    The added span is rounded to the microsecond, halves to even.
    """
    span = F.bround(weeks * F.lit(float(MICROS_PER_WEEK)), 0).cast("long")
    return F.date_from_unix_date(floor_div(F.unix_micros(as_of) + span, MICROS_PER_DAY).cast("int"))


def _clock_parts(ts: Column) -> tuple[Column, Column, Column, Column, Column]:
    micros = F.unix_micros(ts)
    day = floor_div(micros, MICROS_PER_DAY)
    rest = micros - day * F.lit(MICROS_PER_DAY)
    hours = floor_div(rest, 3_600 * MICROS_PER_SECOND)
    minutes = F.pmod(floor_div(rest, 60 * MICROS_PER_SECOND), F.lit(60))
    seconds = F.pmod(floor_div(rest, MICROS_PER_SECOND), F.lit(60))
    fraction = F.pmod(rest, F.lit(MICROS_PER_SECOND))
    return F.date_from_unix_date(day.cast("int")), hours, minutes, seconds, fraction


def iso_date(day: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(day, "yyyy-MM-dd")


def iso_timestamp(ts: Column) -> Column:
    """An instant as UTC ``yyyy-MM-ddTHH:mm:ss``, with ``.ffffff`` only when sub-second."""
    day, hours, minutes, seconds, fraction = _clock_parts(ts)
    base = F.format_string("%sT%02d:%02d:%02d", iso_date(day), hours, minutes, seconds)
    return F.when(fraction == 0, base).otherwise(F.concat(base, F.format_string(".%06d", fraction)))


def compact_timestamp(ts: Column, date_sep: str = "-", middle: str = "-") -> Column:
    """An instant as UTC ``yyyy{sep}MM{sep}dd{middle}HHmmss`` text."""
    day, hours, minutes, seconds, _ = _clock_parts(ts)
    date_text = F.date_format(day, f"yyyy'{date_sep}'MM'{date_sep}'dd") if date_sep else F.date_format(day, "yyyyMMdd")
    return F.concat(date_text, F.lit(middle), F.format_string("%02d%02d%02d", hours, minutes, seconds))


def run_id(as_of: Column) -> Column:
    """Run identifier ``WD-yyyy-MM-dd-HHmmss`` of a run at ``as_of``."""
    return F.concat(F.lit("WD-"), compact_timestamp(as_of, "-", "-"))


def file_stamp(as_of: Column) -> Column:
    """``yyyyMMdd_HHmmss`` stamp of a run at ``as_of``, used in file names."""
    return compact_timestamp(as_of, "", "_")


def daily_runs(start: dt.date | str, end: dt.date | str, hour: int = 8, minute: int = 0) -> list[dt.datetime]:
    """Run instants, one per day from ``start`` to ``end`` inclusive, at hour:minute UTC."""
    first = to_utc_datetime(start).replace(hour=hour, minute=minute, second=0, microsecond=0)
    last = to_utc_datetime(end).replace(hour=hour, minute=minute, second=0, microsecond=0)
    if last < first:
        raise ValueError(f"end {end} is before start {start}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def runs_column(runs: list[dt.datetime]) -> Column:
    """Run instants as an array literal, in ascending order."""
    return F.array(*[F.lit(to_utc_datetime(r)) for r in sorted(runs)])


def evenly_daily(runs: list[dt.datetime]) -> bool:
    """True when the sorted runs are exactly one day apart."""
    ordered = sorted(to_utc_datetime(r) for r in runs)
    return all(b - a == dt.timedelta(days=1) for a, b in zip(ordered, ordered[1:]))


def epoch_micros(value: dt.datetime) -> int:
    """Microseconds since the epoch of an instant (naive values read as UTC)."""
    delta = to_utc_datetime(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
