"""Jobs over one run's combined alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplysentry.functions.dates import as_of_column
from supplysentry.operators import alerts as al
from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sinks.payload import payload_lines
from supplysentry.sources.tables import MONITORING_TABLES, read_monitoring_inputs, read_table, table_profile


def run_alerts(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both detectors at ``as_of`` in the findings layout."""
    as_of = as_of_column(as_of)
    inputs = read_monitoring_inputs(spark, tables_dir)
    expiry = ex.expiry_alerts(inputs.allocations, inputs.inventory, as_of, policy)
    shortfall = sf.shortfall_predictions(inputs.visits, inputs.inventory, as_of, policy)
    return al.alerts_union(expiry, shortfall)


def alerts_union(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All alerts of one run: expiry alerts then shortfall predictions, duplicates kept."""
    return run_alerts(spark, tables_dir, as_of, policy).select(*al.ALERT_COLUMNS)


def details_json(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each alert's type-specific details as JSON."""
    return run_alerts(spark, tables_dir, as_of, policy).select("alert_type", "trial_alias", "location", "batch_lot", "details")


def alert_summary(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts of all alerts and of each severity."""
    return al.alert_summary(run_alerts(spark, tables_dir, as_of, policy))


def alert_buckets(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The six alert-type and severity buckets with their action texts."""
    return al.alert_buckets(run_alerts(spark, tables_dir, as_of, policy)).select("alert_type", "severity", "n", "alerts")


def alert_bucket_members(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per alert with its bucket (alert type and severity), the bucket's exact size and the action text."""
    return al.alert_bucket_members(run_alerts(spark, tables_dir, as_of, policy))


def run_id_iso_dates(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run id, ISO run time and first expiry and stock-out dates."""
    return al.run_header(run_alerts(spark, tables_dir, as_of, policy), as_of)


def alert_payload(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The run's payload document as ordered text fragments; sorted and concatenated they are the JSON object."""
    lines = payload_lines(run_alerts(spark, tables_dir, as_of, policy), as_of)
    return lines.orderBy("section", "element", "chunk")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column profile of the three monitoring inputs, read by name."""
    return table_profile(spark, {name: read_table(spark, name, tables_dir) for name in MONITORING_TABLES})


ALERTS_UNION_SQL = f"WITH {sq.union_ctes()} SELECT {sq.ALERT_COLUMNS_SQL} FROM alerts"

DETAILS_JSON_SQL = f"WITH {sq.union_ctes()} SELECT alert_type, trial_alias, location, batch_lot, details FROM alerts"

ALERT_SUMMARY_SQL = f"""WITH {sq.union_ctes()}
SELECT count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity = 'HIGH') AS high, count(*) FILTER (WHERE severity = 'MEDIUM') AS medium
FROM alerts"""

RUN_ID_ISO_DATES_SQL = f"""WITH {sq.union_ctes()}
SELECT 'WD-' || strftime({sq.AS_OF}, '%Y-%m-%d-%H%M%S') AS run_id, strftime({sq.AS_OF}, '%Y-%m-%dT%H:%M:%S') AS run_timestamp,
       strftime(min(expiry_date), '%Y-%m-%d') AS first_expiry, strftime(min(projected_shortage_date), '%Y-%m-%d') AS first_shortage
FROM alerts"""
