"""Roll-ups of one run's alerts and of stock at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, days_until, parse_iso_date
from supplysentry.functions.grading import rank_severity, severity_rank
from supplysentry.functions.measures import QUANTITY_TYPE, quantity
from supplysentry.operators import expiry as ex
from supplysentry.policy import CRITICAL, DEFAULT_POLICY, HIGH, MEDIUM, Policy


def _severity_counts() -> list:
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical"),
        F.count_if(F.col("severity") == HIGH).alias("high"),
        F.count_if(F.col("severity") == MEDIUM).alias("medium"),
    ]


def orders_at_risk(expiry_alerts: DataFrame) -> DataFrame:
    """Per order with at least one expiry alert: alerts, distinct lots, fewest days and worst severity.

    When an order's alerts name different trials, the smallest name is reported.
    """
    return expiry_alerts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("batch_lot").alias("lots"),
        F.min("days_until_expiry").alias("min_days"),
        rank_severity(F.max(severity_rank(F.col("severity")))).alias("worst_severity"),
        F.min("trial_alias").alias("trial_alias"),
    )


def trial_risk_rollup(alerts: DataFrame) -> DataFrame:
    """Alert counts per (trial, type, severity) with subtotals per (trial, type), per trial and overall.

    ``level`` tells a subtotal from a NULL trial: 3 is the finest level and
    0 the grand total, which is present even without alerts.
    """
    # grouping_id bits mark rolled-up columns: 0 finest, 1 no severity, 3 trial only, 7 total.
    gid = F.grouping_id()
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    rolled = alerts.rollup("trial_alias", "alert_type", "severity").agg(
        level.alias("level"), F.count(F.lit(1)).alias("alerts")
    )
    spark = alerts.sparkSession
    total = spark.createDataFrame([(0, None, None, None, 0)], "level int, trial_alias string, alert_type string, severity string, alerts long")
    return (
        rolled.select("level", "trial_alias", "alert_type", "severity", "alerts")
        .unionByName(total)
        .groupBy("level", "trial_alias", "alert_type", "severity")
        .agg(F.sum("alerts").alias("alerts"))
    )


def location_risk_rollup(alerts: DataFrame) -> DataFrame:
    """Alert counts per (warehouse, alert type), split by severity."""
    return alerts.groupBy("location", "alert_type").agg(*_severity_counts())


def _exact_sum(value) -> F.Column:
    return F.sum(quantity(value)).cast(QUANTITY_TYPE)


def expiry_exposure_by_trial(allocations: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quantity at risk of expiry per trial and severity, each inventory row counted once.

    A semi-join against the distinct open lots keeps one row per inventory
    row however many orders hold its lot; the distinct step collapses hot
    lots on the map side before the shuffle.
    """
    lots = ex.expiring_inventory(inventory, as_of_column(as_of), policy)
    open_lots = ex.open_orders(allocations, policy).select(F.col("material_component_batch").alias("_lot")).distinct()
    exposed = lots.join(open_lots, lots["lot_number"] == open_lots["_lot"], "left_semi")
    return exposed.groupBy("trial_alias", ex.expiry_severity(F.col("days_until_expiry"), policy).alias("severity")).agg(
        F.count_distinct("lot_number").alias("lots"),
        F.count(F.lit(1)).alias("inventory_rows"),
        F.coalesce(_exact_sum(F.col("actual_qty")).cast("double"), F.lit(0.0)).alias("quantity_at_risk"),
    )


STOCK_BUCKETS = ("expired", "within_30", "within_60", "within_90", "later", "undated")


def stock_by_expiry_bucket(inventory: DataFrame, as_of) -> DataFrame:
    """Stock per (trial, warehouse) split by how soon it expires; empty buckets are 0."""
    days = days_until(parse_iso_date(F.col("expiration_date")), as_of_column(as_of))
    bucket = (
        F.when(days.isNull(), "undated")
        .when(days < 0, "expired")
        .when(days < 30, "within_30")
        .when(days < 60, "within_60")
        .when(days <= 90, "within_90")
        .otherwise("later")
    )
    tagged = inventory.select("trial_alias", F.col("warehouse_name").alias("location"), bucket.alias("_bucket"), "actual_qty")
    sums = [
        F.coalesce(_exact_sum(F.when(F.col("_bucket") == b, F.col("actual_qty"))), F.lit(0)).alias(b) for b in STOCK_BUCKETS
    ]
    grouped = tagged.groupBy("trial_alias", "location").agg(*sums)
    total = sum((F.col(b) for b in STOCK_BUCKETS[1:]), F.col(STOCK_BUCKETS[0]))
    return grouped.select(
        "trial_alias", "location", *[F.col(b).cast("double").alias(b) for b in STOCK_BUCKETS], total.cast("double").alias("total")
    )


def weeks_cover_percentiles(covered: DataFrame, fractions=(0.1, 0.5, 0.9), accuracy: int = 100_000) -> DataFrame:
    """Per trial: number of stock groups and approximate percentiles of their weeks of cover."""
    pct = F.percentile_approx("weeks_until_stockout", list(fractions), accuracy)
    grouped = covered.groupBy("trial_alias").agg(F.count(F.lit(1)).alias("groups"), pct.alias("_p"))
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return grouped.select("trial_alias", "groups", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
