"""Expiry-alert jobs and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, parse_iso_date
from supplysentry.functions.measures import quantity
from supplysentry.operators import expiry as ex
from supplysentry.operators import logistics as lg
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import ALLOCATIONS, ENROLLMENT, INVENTORY, ORDERS, SHIPPING_TIMELINES, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, ALLOCATIONS, tables_dir), read_table(spark, INVENTORY, tables_dir)


def open_order_filter(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Allocation rows of open orders, all columns unchanged."""
    return ex.open_orders(read_table(spark, ALLOCATIONS, tables_dir), policy)


def allocation_inventory_join(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every open allocation paired with every inventory row of its lot."""
    allocations, inventory = _inputs(spark, tables_dir)
    pairs = ex.allocated_lots(ex.open_orders(allocations, policy), inventory)
    return pairs.select(
        "batch_lot", "trial_alias", "material_description", "order_id", "order_status", "location", "expiry_text", "quantity"
    )


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory columns renamed to the alert vocabulary."""
    return ex.conform_inventory(read_table(spark, INVENTORY, tables_dir))


def expiry_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inventory row's expiry text and the date it denotes (NULL when not a valid ISO date)."""
    inventory = read_table(spark, INVENTORY, tables_dir)
    return inventory.select("lot_number", "expiration_date", parse_iso_date(F.col("expiration_date")).alias("expiry_date"))


def days_until_expiry(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Whole days to expiry of every inventory row with a readable date."""
    inventory = read_table(spark, INVENTORY, tables_dir)
    dated = ex.with_days_until_expiry(ex.dated_inventory(inventory), as_of_column(as_of))
    return dated.select("lot_number", "expiry_date", "days_until_expiry")


def _expiring_pairs(spark: SparkSession, tables_dir: str, as_of, policy: Policy) -> DataFrame:
    allocations, inventory = _inputs(spark, tables_dir)
    lots = ex.expiring_inventory(inventory, as_of_column(as_of), policy)
    return ex.score_expiry(ex.allocated_lots(ex.open_orders(allocations, policy), lots), policy)


def expiry_horizon_filter(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open allocation and lot pairs that expire within the horizon."""
    return _expiring_pairs(spark, tables_dir, as_of, policy).select(
        "batch_lot", "order_id", "location", "expiry_date", "days_until_expiry"
    )


def expiry_severity(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expiring pairs graded by days left."""
    return _expiring_pairs(spark, tables_dir, as_of, policy).select(
        "batch_lot", "order_id", "location", "days_until_expiry", "severity"
    )


def expiry_recommendation(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Action text of each expiring pair."""
    return _expiring_pairs(spark, tables_dir, as_of, policy).select(
        "batch_lot", "order_id", "location", "severity", "recommended_action"
    )


def quantity_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory quantities as exact decimals."""
    inventory = read_table(spark, INVENTORY, tables_dir)
    return inventory.select("lot_number", "warehouse_name", quantity(F.col("actual_qty")).alias("quantity"))


def expiry_alerts(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lots allocated to open orders that expire within the horizon, graded with an action."""
    allocations, inventory = _inputs(spark, tables_dir)
    return ex.expiry_alerts(allocations, inventory, as_of, policy)


_INV = "complete_warehouse_inventory"
_ALLOC = "allocated_materials_to_orders"

OPEN_ORDER_FILTER_SQL = f"SELECT * FROM {_ALLOC} WHERE {sq.OPEN_STATUS}"

ALLOCATION_INVENTORY_JOIN_SQL = f"""
SELECT a.material_component_batch AS batch_lot, a.trial_alias, a.material_description, a.order_id, a.order_status,
       i.warehouse_name AS location, i.expiration_date AS expiry_text, i.actual_qty AS quantity
FROM {_ALLOC} a JOIN {_INV} i ON a.material_component_batch = i.lot_number
WHERE a.{sq.OPEN_STATUS}"""

PROJECT_RENAME_SQL = f"""
SELECT lot_number AS batch_lot, trial_alias, warehouse_name AS location, description AS material,
       expiration_date AS expiry_text, actual_qty AS quantity
FROM {_INV}"""

EXPIRY_DATE_PARSE_SQL = f"SELECT lot_number, expiration_date, {sq.iso_date('expiration_date')} AS expiry_date FROM {_INV}"

DAYS_UNTIL_EXPIRY_SQL = f"""
WITH d AS (SELECT lot_number, {sq.iso_date('expiration_date')} AS expiry_date FROM {_INV})
SELECT lot_number, expiry_date, {sq.days_between('expiry_date', sq.AS_OF)} AS days_until_expiry
FROM d WHERE expiry_date IS NOT NULL"""

EXPIRY_HORIZON_FILTER_SQL = f"""WITH {sq.expiry_ctes()}
SELECT batch_lot, order_id, location, expiry_date, days_until_expiry FROM expiry"""

EXPIRY_SEVERITY_SQL = f"""WITH {sq.expiry_ctes()}
SELECT batch_lot, order_id, location, days_until_expiry, severity FROM expiry"""

EXPIRY_RECOMMENDATION_SQL = f"""WITH {sq.expiry_ctes()}
SELECT batch_lot, order_id, location, severity, recommended_action FROM expiry"""

QUANTITY_CAST_SQL = f"SELECT lot_number, warehouse_name, CAST(actual_qty AS DECIMAL(28, 6)) AS quantity FROM {_INV}"

EXPIRY_ALERTS_SQL = f"""WITH {sq.expiry_ctes()}
SELECT alert_type, severity, trial_alias, location, batch_lot, material_description, expiry_date, days_until_expiry,
       current_quantity, order_id, order_status, recommended_action
FROM expiry"""


def shipping_lead_time_check(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether each expiring allocated lot can still reach its destination country before it expires."""
    return lg.shipping_lead_time_check(
        read_table(spark, ALLOCATIONS, tables_dir),
        read_table(spark, INVENTORY, tables_dir),
        read_table(spark, ORDERS, tables_dir),
        read_table(spark, ENROLLMENT, tables_dir),
        read_table(spark, SHIPPING_TIMELINES, tables_dir),
        as_of,
        policy,
    )


SHIPPING_LEAD_TIME_CHECK_SQL = f"""WITH {sq.expiry_ctes()},
sites AS (SELECT order_number, min(site_id) AS site_id FROM distribution_order_report GROUP BY order_number),
countries AS (SELECT site, min(country) AS destination_country FROM enrollment_rate_report GROUP BY site),
lanes AS (
    SELECT country_name, ip_helper, TRY_CAST(regexp_extract(ip_timeline, '^\\s*([0-9]+)\\s*days?\\s*$', 1) AS INTEGER) AS days
    FROM ip_shipping_timelines_report
), best AS (
    SELECT country_name, min(days) AS lead_days, min(ip_helper) FILTER (WHERE days = md) AS fastest_lane
    FROM (SELECT *, min(days) OVER (PARTITION BY country_name) AS md FROM lanes WHERE days IS NOT NULL)
    GROUP BY country_name
)
SELECT e.order_id, e.batch_lot, e.location, e.expiry_date, e.days_until_expiry, e.severity, s.site_id,
       c.destination_country, b.fastest_lane, b.lead_days, e.days_until_expiry - b.lead_days AS margin_days,
       e.days_until_expiry - b.lead_days >= 0 AS reachable
FROM expiry e
LEFT JOIN sites s ON e.order_id = s.order_number
LEFT JOIN countries c ON s.site_id = c.site
LEFT JOIN best b ON c.destination_country = b.country_name"""
