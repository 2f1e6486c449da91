"""Plan ahead with the stock at hand: orders that can't be filled, overdue shipments, waste and where surplus helps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, parse_iso_date, utc_date
from supplysentry.functions.measures import QUANTITY_TYPE, quantity, with_default
from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf
from supplysentry.operators.logistics import order_destinations
from supplysentry.policy import DEFAULT_POLICY, Policy

# Waste below this many packages is rounding.
LEAST_WASTE = 1e-6


def open_order_fill_forecast(allocations: DataFrame, inventory: DataFrame, orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each open order gets of each lot it reserves, when a lot serves its orders by order date.

    Orders without a known date come last; equal dates go by order id.  Missing or
    negative requests count as 0, and so does a lot's stock if it is unknown or negative.
    """
    wanted = F.greatest(F.coalesce(F.col("allocated_qty"), F.lit(0)), F.lit(0)).cast("bigint")
    requests = (
        ex.open_orders(allocations, policy)
        .where(F.col("material_component_batch").isNotNull())
        .groupBy("order_id", F.col("material_component_batch").alias("batch_lot"))
        .agg(F.sum(wanted).alias("requested"))
    )
    dates = orders.groupBy(F.col("order_number").alias("order_id")).agg(F.min("order_date").alias("order_date"))
    dated = requests.join(dates, "order_id", "left")

    # Many orders may share a lot: totals by date come first, so that only orders of one day are put in line together.
    days = dated.groupBy("batch_lot", "order_date").agg(F.sum("requested").alias("_day"))
    by_day = Window.partitionBy("batch_lot").orderBy(F.col("order_date").asc_nulls_last())
    days = days.select("batch_lot", F.col("order_date").alias("_date"), (F.sum("_day").over(by_day) - F.col("_day")).alias("_days_before"))
    same_day = dated["order_date"].eqNullSafe(days["_date"]) & (dated["batch_lot"] == days["batch_lot"])
    within_day = Window.partitionBy("batch_lot", "order_date").orderBy("order_id")
    queued = dated.join(days, same_day).select(dated["*"], "_days_before")
    queued = queued.withColumn("_before", F.col("_days_before") + F.sum("requested").over(within_day) - F.col("requested"))

    stock = inventory.groupBy(F.col("lot_number").alias("batch_lot")).agg(F.sum(quantity(F.col("actual_qty"))).alias("_stock"))
    none = F.lit(0).cast(QUANTITY_TYPE)
    on_hand = F.greatest(F.coalesce(F.col("_stock").cast(QUANTITY_TYPE), none), none)
    filled = F.least(F.col("requested").cast(QUANTITY_TYPE), F.greatest((F.col("on_hand") - F.col("_before")).cast(QUANTITY_TYPE), none))
    served = queued.join(stock, "batch_lot", "left").withColumn("on_hand", on_hand).withColumn("filled", filled)
    missing = (F.col("requested") - F.col("filled")).cast(QUANTITY_TYPE)
    return served.select("order_id", "batch_lot", "requested", "on_hand", "filled", missing.alias("missing"))


def outstanding_site_shipments(orders: DataFrame, allocations: DataFrame, enrollment: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open orders that a site should have had before ``as_of``'s day, with their packages per material.

    An order that reserves nothing has one row without a material.
    """
    today = utc_date(as_of_column(as_of))
    requested = parse_iso_date(F.col("requested_delivery_date"))
    late = orders.where(F.col("status").isin(list(policy.open_statuses)) & F.col("actual_delivery_date").isNull() & (requested < today))
    shipments = late.groupBy("order_number").agg(F.min(F.struct("trial_alias", "site_id", requested.alias("request_date"))).alias("o"))
    packages = allocations.groupBy(F.col("order_id").alias("order_number"), "material_description").agg(
        F.sum(F.coalesce(F.col("allocated_qty"), F.lit(0))).cast("bigint").alias("packages")
    )
    countries = order_destinations(late, enrollment).select("order_number", "destination_country")
    return (
        shipments.join(packages, "order_number", "left")
        .join(countries, "order_number", "left")
        .select(
            "o.trial_alias",
            "o.site_id",
            F.col("destination_country").alias("country"),
            "order_number",
            "material_description",
            F.coalesce("packages", F.lit(0).cast("bigint")).alias("package_count"),
            "o.request_date",
            F.date_diff(today, F.col("o.request_date")).alias("days_outstanding"),
        )
    )


def projected_expiry_waste(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How much of each warehouse's stock expires unused if the trial goes on using it at its present rate.

    Every warehouse uses up a material at the whole trial's rate, earliest expiry first.
    """
    as_of = as_of_column(as_of)
    usable = ex.with_days_until_expiry(ex.dated_inventory(inventory), as_of).where("actual_qty > 0 and days_until_expiry >= 0")
    group = [F.col("trial_alias"), F.col("warehouse_name").alias("location"), F.col("description").alias("material")]
    stock = usable.groupBy(*group, "expiry_date", "days_until_expiry").agg(F.sum(quantity(F.col("actual_qty"))).cast("double").alias("quantity"))
    demand = sf.trial_demand(visits, as_of, policy).select(F.col("trial_alias").alias("_trial"), F.col("weekly_consumption_rate").alias("_rate"))
    rated = stock.join(demand, F.col("trial_alias").eqNullSafe(F.col("_trial")), "left")
    rated = rated.withColumn("weekly_consumption_rate", with_default(F.col("_rate"), float(policy.default_weekly_rate)))

    # What is wasted up to a date is the most by which the stock up to any date so far exceeds the use until then.
    in_order = Window.partitionBy("trial_alias", "location", "material").orderBy("expiry_date")
    use = F.col("weekly_consumption_rate") * F.col("days_until_expiry") / 7
    excess = rated.withColumn("_excess", F.sum("quantity").over(in_order) - use)
    total = excess.withColumn("_total", F.greatest(F.lit(0.0), F.max("_excess").over(in_order)))
    wasted = total.withColumn("_wasted", F.col("_total") - F.coalesce(F.lag("_total").over(in_order), F.lit(0.0)))
    return wasted.select(
        "trial_alias",
        "location",
        "material",
        "expiry_date",
        "quantity",
        "weekly_consumption_rate",
        (F.col("quantity") - F.col("_wasted")).alias("used"),
        F.when(F.col("_wasted") < LEAST_WASTE, 0.0).otherwise(F.col("_wasted")).alias("wasted"),
    )


def surplus_and_needs(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """What each warehouse will not use before it expires, and what others lack to last until the stock-out horizon."""
    waste = projected_expiry_waste(visits, inventory, as_of, policy).where("wasted > 0")
    surplus = waste.groupBy("trial_alias", "material", F.col("location").alias("from_location")).agg(
        F.min("expiry_date").alias("first_expiry"), F.sum("wasted").alias("surplus")
    )
    lacking = F.col("weekly_consumption_rate") * F.lit(float(policy.stockout_horizon_weeks)) - F.col("current_quantity")
    needs = sf.shortfall_predictions(visits, inventory, as_of, policy).select(
        "trial_alias", F.col("material_description").alias("material"), F.col("location").alias("to_location"), "severity", lacking.alias("need")
    )
    return surplus, needs


def stock_reallocation_options(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Warehouses whose stock would expire unused beside those about to run out of the same material of the trial.

    Every pair stands for itself: a surplus appears in full beside each need it could serve.
    """
    surplus, needs = surplus_and_needs(visits, inventory, as_of, policy)
    pairs = surplus.join(needs, ["trial_alias", "material"]).where("from_location != to_location")
    columns = ["trial_alias", "material", "from_location", "to_location", "severity", "first_expiry", "surplus", "need"]
    return pairs.select(*columns, F.least("surplus", "need").alias("movable"))
