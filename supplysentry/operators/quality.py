"""Data-quality checks of the extracts: what the detectors would silently skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, VariantType

from supplysentry.functions.dates import MICROS_PER_DAY, date_start_micros, floor_div, parse_iso_date, parse_iso_date_strict
from supplysentry.operators import expiry as ex
from supplysentry.policy import DEFAULT_POLICY, Policy

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def allocations_without_inventory(allocations: DataFrame, inventory: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open allocations whose lot has no inventory row; a NULL lot never matches and is returned."""
    lots = inventory.select(F.col("lot_number").alias("_lot")).distinct()
    open_allocations = ex.open_orders(allocations, policy)
    return open_allocations.join(lots, open_allocations["material_component_batch"] == lots["_lot"], "left_anti")


def expiry_quarantine(inventory: DataFrame) -> DataFrame:
    """Inventory rows whose expiry is not a valid ISO date, with the reason: missing, blank or unparseable."""
    text = F.col("expiration_date")
    reason = (
        F.when(text.isNull(), "missing").when(F.trim(F.regexp_replace(text, r"\s", " ")) == "", "blank").otherwise("unparseable")
    )
    return inventory.where(parse_iso_date(text).isNull()).withColumn("reason", reason)


QUARANTINE_REASONS = ("missing", "blank", "unparseable")


def reason_counts(quarantined: DataFrame) -> list:
    """Aggregate expressions counting quarantined rows per reason (for an ``Observation``)."""
    return [F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]


VISIT_DATE_REASONS = ("valid", "missing", "invalid")


def visit_date_validation(visits: DataFrame) -> DataFrame:
    """Visit rows per reason: valid ISO date, missing, or invalid; all three reasons present."""
    text = F.col("visit_date")
    valid = parse_iso_date(text).isNotNull()
    counts = visits.agg(
        F.count_if(valid).alias("valid"),
        F.count_if(text.isNull()).alias("missing"),
        F.count_if(text.isNotNull() & ~valid).alias("invalid"),
    )
    return counts.select(F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in VISIT_DATE_REASONS])).alias("_r")).select("_r.reason", "_r.rows")


def _row_key(table: DataFrame) -> list[Column]:
    """Short columns that are equal exactly where whole rows are (NULL equal to NULL).

    Plain values go into one SHA-256 digest, each with its length before it; nested ones stay as they are.
    """
    plain, nested = [], []
    for field in table.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = value + F.lit(0.0).cast(field.dataType)  # makes -0.0 equal to 0.0
        if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            nested.append(value)
        else:
            text = value.cast("string")
            plain.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return [F.unhex(F.sha2(F.concat(F.lit(""), *plain), 256)).alias("_digest"), *nested]


def duplicate_rows(name: str, table: DataFrame) -> DataFrame:
    """Row count, distinct rows (every column compared, NULL equal to NULL) and repeats of one table.

    Grouping collapses copies on the map side before the shuffle.  Rows are grouped by digests, as
    a well compressed file holds more rows than a task has memory for.
    """
    per_row = table.groupBy(*_row_key(table)).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        "distinct_rows",
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_rows` for each table; repeats are reported, never removed."""
    parts = [duplicate_rows(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical_alias(raw) -> F.Column:
    """Trial alias with surrounding white space removed and ASCII letters upper-cased."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.translate(trimmed, _LOWER, _LOWER.upper())


def trial_alias_variants(visits: DataFrame, inventory: DataFrame, allocations: DataFrame) -> DataFrame:
    """Every distinct non-null trial spelling across the three inputs, its canonical form and row counts."""
    raw = (
        visits.select(F.col("trial_alias").alias("raw_alias"), F.lit("visit").alias("_src"))
        .unionByName(inventory.select(F.col("trial_alias").alias("raw_alias"), F.lit("inventory").alias("_src")))
        .unionByName(allocations.select(F.col("trial_alias").alias("raw_alias"), F.lit("allocation").alias("_src")))
        .where(F.col("raw_alias").isNotNull())
    )
    return raw.groupBy("raw_alias").agg(
        F.count_if(F.col("_src") == "visit").alias("visit_rows"),
        F.count_if(F.col("_src") == "inventory").alias("inventory_rows"),
        F.count_if(F.col("_src") == "allocation").alias("allocation_rows"),
    ).select("raw_alias", canonical_alias(F.col("raw_alias")).alias("canonical_alias"), "visit_rows", "inventory_rows", "allocation_rows")


def late_entry_visits(visits: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per trial: visits, visits keyed in more than ``lag_days`` days after the visit, and the largest delay."""
    day = parse_iso_date_strict(F.col("visit_date"), "visit_date")
    delay = F.unix_micros(F.col("entered_at")) - date_start_micros(day)
    dated = visits.select("trial_alias", delay.alias("_delay")).where(F.col("_delay").isNotNull())
    return dated.groupBy("trial_alias").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("_delay") > F.lit(lag_days * MICROS_PER_DAY)).alias("late_visits"),
        floor_div(F.max("_delay"), MICROS_PER_DAY).cast("int").alias("max_delay_days"),
    )
