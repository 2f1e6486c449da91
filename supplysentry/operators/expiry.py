"""Expiry alerts: lots allocated to open orders that expire within the horizon.

Plan shape: the inventory side is parsed, dated and filtered to the horizon
before the join, and the allocation side is filtered to open orders, so the
shuffle join on the lot only moves rows that can alert.  The join is many to
many on purpose (every open order of a lot times every inventory row of it);
hot lots are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, days_until, parse_iso_date
from supplysentry.functions.grading import severity
from supplysentry.functions.messages import expiry_action
from supplysentry.policy import DEFAULT_POLICY, EXPIRY_ALERT, Policy

EXPIRY_ALERT_COLUMNS = [
    "alert_type",
    "severity",
    "trial_alias",
    "location",
    "batch_lot",
    "material_description",
    "expiry_date",
    "days_until_expiry",
    "current_quantity",
    "order_id",
    "order_status",
    "recommended_action",
]


def open_orders(allocations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Allocation rows of open orders; the status must match exactly, NULL is dropped."""
    return allocations.where(F.col("order_status").isin(list(policy.open_statuses)))


def conform_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory columns in the alert vocabulary, values unchanged."""
    return inventory.select(
        F.col("lot_number").alias("batch_lot"),
        F.col("trial_alias"),
        F.col("warehouse_name").alias("location"),
        F.col("description").alias("material"),
        F.col("expiration_date").alias("expiry_text"),
        F.col("actual_qty").alias("quantity"),
    )


def dated_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory rows with a readable expiry date, with ``expiry_date`` added."""
    return inventory.withColumn("expiry_date", parse_iso_date(F.col("expiration_date"))).where(
        F.col("expiry_date").isNotNull()
    )


def with_days_until_expiry(dated: DataFrame, as_of: Column) -> DataFrame:
    """Add ``days_until_expiry`` relative to ``as_of``."""
    return dated.withColumn("days_until_expiry", days_until(F.col("expiry_date"), as_of))


def allocated_lots(open_allocations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pair each open allocation with every inventory row of the same lot.

    Exact text match; a NULL lot matches nothing.  Extra inventory columns
    (such as a parsed expiry date) are carried through.
    """
    a = open_allocations.select(
        F.col("material_component_batch").alias("batch_lot"),
        "trial_alias",
        "material_description",
        "order_id",
        "order_status",
    )
    carried = [c for c in ("expiry_date", "days_until_expiry") if c in inventory.columns]
    i = inventory.select(
        F.col("lot_number").alias("_lot"),
        F.col("warehouse_name").alias("location"),
        F.col("expiration_date").alias("expiry_text"),
        F.col("actual_qty").alias("quantity"),
        *carried,
    )
    return a.join(i, a["batch_lot"] == i["_lot"], "inner").drop("_lot")


def expiring_inventory(inventory: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Inventory rows with a readable expiry at most ``expiry_horizon_days`` days away (no lower bound)."""
    dated = with_days_until_expiry(dated_inventory(inventory), as_of)
    return dated.where(F.col("days_until_expiry") <= policy.expiry_horizon_days)


def expiry_severity(days: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """CRITICAL under 30 days (expired included), HIGH under 60, else MEDIUM."""
    return severity(days, policy.expiry_critical_days, policy.expiry_high_days)


def score_expiry(pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grade expiring pairs and shape them as expiry alerts.

    ``pairs`` carries the columns of :func:`allocated_lots` plus
    ``expiry_date`` and ``days_until_expiry``; other columns are kept.
    """
    sev = expiry_severity(F.col("days_until_expiry"), policy)
    keep = [c for c in pairs.columns if c not in set(EXPIRY_ALERT_COLUMNS) | {"quantity", "expiry_text"}]
    return pairs.select(
        F.lit(EXPIRY_ALERT).alias("alert_type"),
        sev.alias("severity"),
        "trial_alias",
        "location",
        "batch_lot",
        "material_description",
        "expiry_date",
        "days_until_expiry",
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("current_quantity"),
        "order_id",
        "order_status",
        expiry_action(sev, F.col("batch_lot"), F.col("days_until_expiry")).alias("recommended_action"),
        *keep,
    )


def expiry_alerts(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One alert per open allocation and inventory row of its lot that expires within the horizon.

    Quantities repeat per order (each alert carries its inventory row's whole
    quantity), so never sum ``current_quantity`` over these alerts.  A NULL
    quantity is reported as 0.
    """
    as_of = as_of_column(as_of)
    lots = expiring_inventory(inventory, as_of, policy)
    pairs = allocated_lots(open_orders(allocations, policy), lots)
    return score_expiry(pairs, policy).select(*EXPIRY_ALERT_COLUMNS)
