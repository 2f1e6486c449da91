"""Data-quality jobs over the extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from supplysentry.operators import quality as qu
from supplysentry.operators.trial_names import match_trial_names
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.session import scratch_path, unique_name
from supplysentry.sources.tables import ALLOCATIONS, EXTRACT_TABLES, INVENTORY, MONITORING_TABLES, TRIAL_NAMES, VISITS, read_table


def allocations_without_inventory(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open allocations whose lot is missing from the inventory extract."""
    return qu.allocations_without_inventory(read_table(spark, ALLOCATIONS, tables_dir), read_table(spark, INVENTORY, tables_dir), policy)


@dataclass(frozen=True)
class QuarantineResult:
    """Where the quarantined rows went, and how many per reason."""

    path: str
    counts: dict[str, int]


def quarantine_expiry_dates(inventory: DataFrame, path: str) -> QuarantineResult:
    """Write inventory rows with an unreadable expiry to their own table; count them per reason in the same job."""
    quarantined = qu.expiry_quarantine(inventory)
    observed = Observation(unique_name("expiry_quarantine"))
    quarantined.observe(observed, *qu.reason_counts(quarantined)).write.mode("errorifexists").parquet(path)
    return QuarantineResult(path=path, counts={k: int(v) for k, v in observed.get.items()})


def expiry_date_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantine inventory rows with unreadable expiry dates and return the quarantined rows."""
    root = work_dir or scratch_path(spark, "expiry-quarantine")
    result = quarantine_expiry_dates(read_table(spark, INVENTORY, tables_dir), f"{root}/quarantine")
    return spark.read.parquet(result.path)


def fuzzy_trial_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trial that each loosely typed name means, among the aliases that the monitoring tables hold."""
    aliases = [read_table(spark, name, tables_dir).select("trial_alias").distinct() for name in MONITORING_TABLES]
    return match_trial_names(read_table(spark, TRIAL_NAMES, tables_dir), aliases[0].unionByName(aliases[1]).unionByName(aliases[2]))


def visit_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows with a valid, missing or invalid date."""
    return qu.visit_date_validation(read_table(spark, VISITS, tables_dir))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each extract."""
    return qu.duplicate_row_report({name: read_table(spark, name, tables_dir) for name in EXTRACT_TABLES})


def trial_alias_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trial-alias spelling across the monitoring inputs with its canonical form."""
    return qu.trial_alias_variants(read_table(spark, VISITS, tables_dir), read_table(spark, INVENTORY, tables_dir), read_table(spark, ALLOCATIONS, tables_dir))


def late_entry_visits(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Per trial, visits keyed in long after they took place."""
    return qu.late_entry_visits(read_table(spark, VISITS, tables_dir), lag_days)


ALLOCATIONS_WITHOUT_INVENTORY_SQL = f"""
SELECT * FROM allocated_materials_to_orders a
WHERE a.{sq.OPEN_STATUS}
  AND NOT EXISTS (SELECT 1 FROM complete_warehouse_inventory i WHERE i.lot_number = a.material_component_batch)"""

EXPIRY_DATE_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN expiration_date IS NULL THEN 'missing'
               WHEN trim(regexp_replace(expiration_date, '\\s', ' ', 'g')) = '' THEN 'blank'
               ELSE 'unparseable' END AS reason
FROM complete_warehouse_inventory WHERE {sq.iso_date('expiration_date')} IS NULL"""

VISIT_DATE_VALIDATION_SQL = f"""
WITH r AS (
    SELECT CASE WHEN visit_date IS NULL THEN 'missing' WHEN {sq.iso_date('visit_date')} IS NOT NULL THEN 'valid'
                ELSE 'invalid' END AS reason
    FROM patient_status_and_treatment_report
)
SELECT k.reason, count(r.reason) AS rows
FROM (VALUES ('valid'), ('missing'), ('invalid')) k(reason) LEFT JOIN r ON r.reason = k.reason
GROUP BY k.reason"""

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in EXTRACT_TABLES
)

TRIAL_ALIAS_VARIANTS_SQL = """
WITH raw AS (
    SELECT trial_alias AS raw_alias, 'visit' AS src FROM patient_status_and_treatment_report
    UNION ALL SELECT trial_alias, 'inventory' FROM complete_warehouse_inventory
    UNION ALL SELECT trial_alias, 'allocation' FROM allocated_materials_to_orders
)
SELECT raw_alias,
       translate(regexp_replace(raw_alias, '^\\s+|\\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS canonical_alias,
       count(*) FILTER (WHERE src = 'visit') AS visit_rows, count(*) FILTER (WHERE src = 'inventory') AS inventory_rows,
       count(*) FILTER (WHERE src = 'allocation') AS allocation_rows
FROM raw WHERE raw_alias IS NOT NULL GROUP BY raw_alias"""

LATE_ENTRY_VISITS_SQL = """
WITH v AS (
    SELECT trial_alias,
           epoch_us(entered_at) - epoch_us(CAST(CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS TIMESTAMP)) AS delay
    FROM patient_status_and_treatment_report WHERE visit_date IS NOT NULL
)
SELECT trial_alias, count(*) AS visits, count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_visits,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM v GROUP BY trial_alias"""
