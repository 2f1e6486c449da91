"""Follow packages to the trial sites: who got a lot, and what each site has left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, parse_iso_date, utc_date


def deliveries(orders: DataFrame, as_of) -> DataFrame:
    """``order_id, site_id, delivered`` of every order that arrived up to ``as_of``'s day; copies of an order count once."""
    delivered = parse_iso_date(F.col("actual_delivery_date"))
    arrived = orders.select(F.col("order_number").alias("order_id"), "site_id", delivered.alias("delivered")).where(F.col("delivered") <= utc_date(as_of_column(as_of)))
    return arrived.distinct()


def lot_recall_trace(allocations: DataFrame, orders: DataFrame, visits: DataFrame, as_of) -> DataFrame:
    """Every site that received a lot, with its packages and the patients who may have been given it.

    A patient counts if the site handed them anything since the lot's first delivery, that
    is, if their last such visit was not before it.  So one day per patient and site is
    enough, and patients are counted by day rather than paired with lots.
    """
    reserved = allocations.where("material_component_batch is not null").groupBy(F.col("material_component_batch").alias("batch_lot"), "order_id")
    packages = reserved.agg(F.sum(F.coalesce("allocated_qty", F.lit(0))).alias("packages"))
    received = packages.join(deliveries(orders, as_of), "order_id").groupBy("batch_lot", "site_id")
    received = received.agg(F.count_distinct("order_id").alias("orders"), F.sum("packages").alias("packages"), F.min("delivered").alias("first_delivery"))

    day = parse_iso_date(F.col("visit_date"))
    served = visits.where((F.col("kits_dispensed") > 0) & F.col("patient").isNotNull()).select(F.col("site_number").alias("site_id"), "patient", day.alias("day"))
    last = served.where(F.col("day") <= utc_date(as_of_column(as_of))).groupBy("site_id", "patient").agg(F.max("day").alias("day"))
    days = last.groupBy("site_id", "day").agg(F.count("*").alias("last_seen"))

    # Lots and days of a site in one line, latest first: a lot's patients are those seen for the last time before its place.
    timeline = received.withColumn("day", F.col("first_delivery")).unionByName(days, allowMissingColumns=True)
    latest_first = Window.partitionBy("site_id").orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.withColumn("patients", F.coalesce(F.sum("last_seen").over(latest_first), F.lit(0)))
    return counted.where("batch_lot is not null").select("batch_lot", "site_id", "orders", "packages", "first_delivery", "patients")


def site_supply_ledger(orders: DataFrame, allocations: DataFrame, visits: DataFrame, as_of) -> DataFrame:
    """What each site received and handed out on a day, and what it should have left after it.

    A negative balance means that more was handed out than is known to have arrived.
    """
    today = utc_date(as_of_column(as_of))
    packages = allocations.groupBy("order_id").agg(F.sum("allocated_qty").alias("received"))
    arrived = packages.join(deliveries(orders, as_of), "order_id").select("site_id", F.col("delivered").alias("day"), "received")
    handed_out = visits.select(F.col("site_number").alias("site_id"), parse_iso_date(F.col("visit_date")).alias("day"), F.col("kits_dispensed").alias("dispensed"))
    entries = arrived.unionByName(handed_out.where(F.col("day") <= today), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    days = entries.groupBy("site_id", "day").agg(total("received"), total("dispensed")).where("received != 0 or dispensed != 0")
    so_far = Window.partitionBy("site_id").orderBy("day")
    return days.withColumn("balance", F.sum(F.col("received") - F.col("dispensed")).over(so_far))
