"""Stock-planning jobs: fill forecast, overdue shipments, projected waste and reallocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplysentry.operators import extension, sites, transfers
from supplysentry.operators import planning as pl
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import ALLOCATIONS, ENROLLMENT, INVENTORY, ORDERS, RE_EVALUATIONS, SHIPPING_TIMELINES, SUBMISSIONS, VISITS, read_table


def open_order_fill_forecast(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What every open order gets of the lots it reserves, and what is missing."""
    allocations, inventory, orders = (read_table(spark, t, tables_dir) for t in (ALLOCATIONS, INVENTORY, ORDERS))
    return pl.open_order_fill_forecast(allocations, inventory, orders, policy)


def outstanding_site_shipments(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Overdue shipments to sites, what they hold and for how many days they are late."""
    orders, allocations, enrollment = (read_table(spark, t, tables_dir) for t in (ORDERS, ALLOCATIONS, ENROLLMENT))
    return pl.outstanding_site_shipments(orders, allocations, enrollment, as_of, policy)


def projected_expiry_waste(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock that will expire unused at each trial's present rate of use."""
    return pl.projected_expiry_waste(read_table(spark, VISITS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)


def stock_reallocation_options(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Surplus stock matched with warehouses that are about to run out of it."""
    return pl.stock_reallocation_options(read_table(spark, VISITS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)


def shelf_life_extension_check(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expiring lots by destination country, with the evidence for and against a longer shelf life."""
    names = (ALLOCATIONS, INVENTORY, ORDERS, ENROLLMENT, SHIPPING_TIMELINES, RE_EVALUATIONS, SUBMISSIONS)
    return extension.shelf_life_extension_check(*(read_table(spark, t, tables_dir) for t in names), as_of, policy)


def stock_transfer_plan(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which warehouse sends how many packages where, so that surplus fills needs and none is promised twice."""
    return transfers.stock_transfer_plan(read_table(spark, VISITS, tables_dir), read_table(spark, INVENTORY, tables_dir), as_of, policy)


def lot_recall_trace(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Every delivered lot with the sites that received it and the patients who may have been given it."""
    return sites.lot_recall_trace(*(read_table(spark, t, tables_dir) for t in (ALLOCATIONS, ORDERS, VISITS)), as_of)


def site_supply_ledger(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """What each site received, handed out and has left, day by day."""
    return sites.site_supply_ledger(*(read_table(spark, t, tables_dir) for t in (ORDERS, ALLOCATIONS, VISITS)), as_of)


_DELIVERED = f"""delivered AS (
    SELECT DISTINCT order_number AS order_id, site_id, {sq.iso_date('actual_delivery_date')} AS day
    FROM distribution_order_report WHERE {sq.iso_date('actual_delivery_date')} <= CAST({sq.AS_OF} AS DATE)
)"""

LOT_RECALL_TRACE_SQL = f"""WITH {_DELIVERED}, received AS (
    SELECT a.material_component_batch AS batch_lot, d.site_id, count(DISTINCT d.order_id) AS orders,
           CAST(sum(coalesce(a.allocated_qty, 0)) AS BIGINT) AS packages, min(d.day) AS first_delivery
    FROM allocated_materials_to_orders a JOIN delivered d USING (order_id)
    WHERE a.material_component_batch IS NOT NULL GROUP BY 1, 2
)
SELECT r.batch_lot, r.site_id, r.orders, r.packages, r.first_delivery, count(DISTINCT v.patient) AS patients
FROM received r LEFT JOIN patient_status_and_treatment_report v
  ON v.site_number = r.site_id AND v.kits_dispensed > 0
 AND {sq.iso_date('v.visit_date')} BETWEEN r.first_delivery AND CAST({sq.AS_OF} AS DATE)
GROUP BY ALL"""

SITE_SUPPLY_LEDGER_SQL = f"""WITH {_DELIVERED}, entries AS (
    SELECT d.site_id, d.day, coalesce(a.allocated_qty, 0) AS received, 0 AS dispensed
    FROM allocated_materials_to_orders a JOIN delivered d USING (order_id)
    UNION ALL
    SELECT site_number, {sq.iso_date('visit_date')}, 0, coalesce(kits_dispensed, 0)
    FROM patient_status_and_treatment_report WHERE {sq.iso_date('visit_date')} <= CAST({sq.AS_OF} AS DATE)
), days AS (
    SELECT site_id, day, CAST(sum(received) AS BIGINT) AS received, CAST(sum(dispensed) AS BIGINT) AS dispensed FROM entries GROUP BY 1, 2
)
SELECT *, CAST(sum(received - dispensed) OVER (PARTITION BY site_id ORDER BY day) AS BIGINT) AS balance
FROM days WHERE received != 0 OR dispensed != 0"""
