"""Streaming jobs over the given tables, each table read as a stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplysentry.operators.shortfall import SHORTFALL_COLUMNS
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.session import scratch_path
from supplysentry.sources.tables import ALLOCATIONS, INVENTORY, VISITS, read_table
from supplysentry.streaming import expiry as sx
from supplysentry.streaming import silence
from supplysentry.streaming import visits as sv


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a stream; a missing or empty folder is an error."""
    table = read_table(spark, name, tables_dir)
    return sv.table_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", table.schema)


def streaming_visit_consumption(
    spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per-trial recent demand kept current from the visit stream; the table after all rows."""
    root = work_dir or scratch_path(spark, "stream-consumption")
    table = sv.run_consumption_stream(spark, _stream(spark, tables_dir, VISITS), root, as_of, policy)
    return table.current().select("trial_alias", "total_patients", "total_visits", "active_months", "visits_per_month")


def streaming_monthly_visit_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Visits and patients per trial and month kept current from the visit stream."""
    root = work_dir or scratch_path(spark, "stream-monthly")
    table = sv.run_monthly_stream(spark, _stream(spark, tables_dir, VISITS), root)
    return table.current().select("trial_alias", "month", "visits", "patients")


def streaming_shortfall_predictions(
    spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Shortfall predictions refreshed from the visit stream against the inventory."""
    root = work_dir or scratch_path(spark, "stream-shortfall")
    table = sv.run_shortfall_stream(spark, _stream(spark, tables_dir, VISITS), read_table(spark, INVENTORY, tables_dir), root, as_of, policy)
    return table.current().select(*SHORTFALL_COLUMNS)


def streaming_expiry_alerts(
    spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Expiry alerts appended as allocation records stream in."""
    root = work_dir or scratch_path(spark, "stream-expiry")
    allocations = _stream(spark, tables_dir, ALLOCATIONS)
    return sx.run_expiry_stream(spark, allocations, read_table(spark, INVENTORY, tables_dir), root, as_of, policy)


def streaming_silent_sites(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Sites without visits for 30 days or more, corrected as late visits arrive."""
    root = work_dir or scratch_path(spark, "stream-silence")
    table = silence.run_silence_stream(spark, _stream(spark, tables_dir, VISITS), root, as_of)
    return table.current().select("site_number", "last_visit", "next_visit", "days_silent")


STREAMING_SILENT_SITES_SQL = f"""WITH days AS (
    SELECT DISTINCT site_number, {sq.iso_date('visit_date')} AS day FROM patient_status_and_treatment_report
    WHERE site_number IS NOT NULL AND {sq.iso_date('visit_date')} <= CAST({sq.AS_OF} AS DATE)
), gaps AS (
    SELECT site_number, day AS last_visit, lead(day) OVER (PARTITION BY site_number ORDER BY day) AS next_visit FROM days
)
SELECT *, CAST(coalesce(next_visit, CAST({sq.AS_OF} AS DATE)) - last_visit AS INTEGER) AS days_silent
FROM gaps WHERE coalesce(next_visit, CAST({sq.AS_OF} AS DATE)) - last_visit >= 30"""
