"""Can an expiring allocated lot still reach its destination before it expires?

Destination: the allocation's order (``distribution_order_report``, whose
repeated rows are copies) names a site, and the enrollment report names the
site's country.  Lead time: the fastest shipping lane to that country
(``ip_shipping_timelines_report``, "N days" per country and mode).  A lot
arrives in time when the lane's days are at most its whole days to expiry,
so it lands before expiry day starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column
from supplysentry.operators import expiry as ex
from supplysentry.policy import DEFAULT_POLICY, Policy

LEAD_TIME_COLUMNS = [
    "order_id",
    "batch_lot",
    "location",
    "expiry_date",
    "days_until_expiry",
    "severity",
    "site_id",
    "destination_country",
    "fastest_lane",
    "lead_days",
    "margin_days",
    "reachable",
]


def lane_days(timeline) -> F.Column:
    """Whole days of a lane's timeline text such as ``9 days``; NULL when it does not read as days."""
    return F.regexp_extract(timeline, r"^\s*([0-9]+)\s*days?\s*$", 1).try_cast("int")


def fastest_lanes(timelines: DataFrame) -> DataFrame:
    """Per destination country: the fewest lane days and that lane (the smallest lane id among ties)."""
    lanes = timelines.select("country_name", "ip_helper", lane_days(F.col("ip_timeline")).alias("days")).where(
        F.col("days").isNotNull()
    )
    best = lanes.groupBy("country_name").agg(F.min(F.struct("days", "ip_helper")).alias("_best"))
    return best.select("country_name", F.col("_best.days").alias("lead_days"), F.col("_best.ip_helper").alias("fastest_lane"))


def order_destinations(orders: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per order number: its site and the site's country (copies of an order collapse to one row)."""
    sites = orders.groupBy("order_number").agg(F.min("site_id").alias("site_id"))
    countries = enrollment.groupBy("site").agg(F.min("country").alias("destination_country"))
    return sites.join(countries, sites["site_id"] == countries["site"], "left").select(
        "order_number", "site_id", "destination_country"
    )


def shipping_lead_time_check(
    allocations: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    enrollment: DataFrame,
    timelines: DataFrame,
    as_of,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Every expiry alert with its destination, fastest lane, days to spare and whether it arrives in time.

    Alerts whose order, site or country has no lane keep NULL lane columns.
    """
    alerts = ex.expiry_alerts(allocations, inventory, as_of_column(as_of), policy)
    dest = order_destinations(orders, enrollment)
    lanes = fastest_lanes(timelines)
    with_dest = alerts.join(dest, alerts["order_id"] == dest["order_number"], "left")
    with_lane = with_dest.join(lanes, with_dest["destination_country"] == lanes["country_name"], "left")
    margin = F.col("days_until_expiry") - F.col("lead_days")
    return with_lane.select(
        "order_id",
        "batch_lot",
        "location",
        "expiry_date",
        "days_until_expiry",
        "severity",
        "site_id",
        "destination_country",
        "fastest_lane",
        "lead_days",
        margin.alias("margin_days"),
        (margin >= 0).alias("reachable"),
    )
