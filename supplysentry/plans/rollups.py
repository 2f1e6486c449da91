"""Roll-up jobs over one run's alerts and the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplysentry.operators import expiry as ex
from supplysentry.operators import rollups as ru
from supplysentry.operators import shortfall as sf
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.plans.report import run_alerts
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import ALLOCATIONS, INVENTORY, VISITS, read_table


def orders_at_risk(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per open order with expiring lots: alerts, lots, fewest days left and worst severity."""
    alerts = ex.expiry_alerts(read_table(spark, ALLOCATIONS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)
    return ru.orders_at_risk(alerts)


def trial_risk_rollup(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alert counts per trial, type and severity with all subtotals."""
    return ru.trial_risk_rollup(run_alerts(spark, tables_dir, as_of, policy))


def location_risk_rollup(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alert counts per warehouse and alert type by severity."""
    return ru.location_risk_rollup(run_alerts(spark, tables_dir, as_of, policy))


def expiry_exposure_by_trial(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quantity at risk of expiry per trial and severity, each inventory row once."""
    return ru.expiry_exposure_by_trial(read_table(spark, ALLOCATIONS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)


def stock_by_expiry_bucket(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Stock per trial and warehouse by time to expiry."""
    return ru.stock_by_expiry_bucket(read_table(spark, INVENTORY, tables_dir), as_of)


def approx_weeks_cover_percentiles(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per trial: stock groups and approximate 10th, 50th and 90th percentiles of weeks of cover."""
    covered = sf.weeks_until_stockout(read_table(spark, VISITS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)
    return ru.weeks_cover_percentiles(covered)


ORDERS_AT_RISK_SQL = f"""WITH {sq.expiry_ctes()}
SELECT order_id, count(*) AS alerts, count(DISTINCT batch_lot) AS lots, min(days_until_expiry) AS min_days,
       {sq.RANK_SEVERITY.format(r='max(' + sq.SEVERITY_RANK + ')')} AS worst_severity, min(trial_alias) AS trial_alias
FROM expiry GROUP BY order_id"""

TRIAL_RISK_ROLLUP_SQL = f"""WITH {sq.union_ctes()}
SELECT 3 AS level, trial_alias, alert_type, severity, count(*) AS alerts FROM alerts GROUP BY trial_alias, alert_type, severity
UNION ALL
SELECT 2, trial_alias, alert_type, NULL, count(*) FROM alerts GROUP BY trial_alias, alert_type
UNION ALL
SELECT 1, trial_alias, NULL, NULL, count(*) FROM alerts GROUP BY trial_alias
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*) FROM alerts"""

LOCATION_RISK_ROLLUP_SQL = f"""WITH {sq.union_ctes()}
SELECT location, alert_type, count(*) AS total, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity = 'HIGH') AS high, count(*) FILTER (WHERE severity = 'MEDIUM') AS medium
FROM alerts GROUP BY location, alert_type"""

EXPIRY_EXPOSURE_BY_TRIAL_SQL = f"""
WITH d AS (
    SELECT *, {sq.iso_date('expiration_date')} AS expiry_date FROM complete_warehouse_inventory
), e AS (
    SELECT *, {sq.days_between('expiry_date', sq.AS_OF)} AS days FROM d
    WHERE expiry_date IS NOT NULL AND {sq.days_between('expiry_date', sq.AS_OF)} <= 90
      AND lot_number IN (SELECT material_component_batch FROM allocated_materials_to_orders WHERE {sq.OPEN_STATUS})
)
SELECT trial_alias, {sq.tier('days', 30, 60)} AS severity, count(DISTINCT lot_number) AS lots, count(*) AS inventory_rows,
       CAST(coalesce(sum(CAST(actual_qty AS DECIMAL(28, 6))), 0) AS DOUBLE) AS quantity_at_risk
FROM e GROUP BY trial_alias, {sq.tier('days', 30, 60)}"""

STOCK_BY_EXPIRY_BUCKET_SQL = f"""
WITH d AS (
    SELECT trial_alias, warehouse_name AS location, CAST(actual_qty AS DECIMAL(28, 6)) AS q,
           {sq.days_between(sq.iso_date('expiration_date'), sq.AS_OF)} AS days
    FROM complete_warehouse_inventory
)
SELECT trial_alias, location,
       CAST(coalesce(sum(q) FILTER (WHERE days < 0), 0) AS DOUBLE) AS expired,
       CAST(coalesce(sum(q) FILTER (WHERE days >= 0 AND days < 30), 0) AS DOUBLE) AS within_30,
       CAST(coalesce(sum(q) FILTER (WHERE days >= 30 AND days < 60), 0) AS DOUBLE) AS within_60,
       CAST(coalesce(sum(q) FILTER (WHERE days >= 60 AND days <= 90), 0) AS DOUBLE) AS within_90,
       CAST(coalesce(sum(q) FILTER (WHERE days > 90), 0) AS DOUBLE) AS later,
       CAST(coalesce(sum(q) FILTER (WHERE days IS NULL), 0) AS DOUBLE) AS undated,
       CAST(coalesce(sum(q), 0) AS DOUBLE) AS total
FROM d GROUP BY trial_alias, location"""
