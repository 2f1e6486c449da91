"""Can the shelf life of an expiring lot be extended for the countries that it is reserved for?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, parse_iso_date, utc_date
from supplysentry.operators import expiry as ex
from supplysentry.operators.logistics import fastest_lanes, order_destinations
from supplysentry.policy import DEFAULT_POLICY, Policy

EXTENSION = "Shelf-Life Extension"


def shelf_life_extension_check(
    allocations: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    enrollment: DataFrame,
    timelines: DataFrame,
    evaluations: DataFrame,
    submissions: DataFrame,
    as_of,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per expiring lot, material, expiry date and destination country, with the evidence and the decision.

    ``extendable`` needs all three: the material's latest finished re-evaluation passed, the
    country approved a shelf-life extension for the trial, and the fastest lane gets
    there before the lot expires.  Only what was known at ``as_of`` counts; a later
    re-evaluation that is still pending stands beside the finished one.  Missing evidence
    counts against an extension and is named in ``missing``.  A lot that no open order
    holds, or whose order's country is unknown, has one row without a country.
    """
    today = utc_date(as_of_column(as_of))
    known = lambda date: F.coalesce(parse_iso_date(F.col(date)) <= today, F.lit(False))
    lots = ex.expiring_inventory(inventory, as_of_column(as_of), policy).where("lot_number is not null")
    lots = lots.select(F.col("lot_number").alias("batch_lot"), "trial_alias", F.col("description").alias("material"), "expiry_date", "days_until_expiry").distinct()
    reserved = ex.open_orders(allocations, policy).select(F.col("material_component_batch").alias("batch_lot"), F.col("order_id").alias("order_number"))
    countries = order_destinations(orders, enrollment).select("order_number", F.col("destination_country").alias("country")).where("country is not null")
    destinations = reserved.join(countries, "order_number").select("batch_lot", "country").distinct()

    finished = F.col("outcome") != "Pending"
    latest = lambda rows: F.max(F.when(rows, F.struct("evaluation_date", "evaluation_number", "outcome")))
    technical = evaluations.where(known("evaluation_date")).groupBy("trial_alias", F.col("material_description").alias("material"))
    technical = technical.agg(latest(finished).alias("evaluation"), latest(~finished).alias("pending"))
    approved = (F.col("submission_status") == "Approved") & known("approved_date")
    best = F.max(F.struct(approved.alias("approved"), "submitted_date", "submission_number", "submission_status"))
    regulatory = submissions.where((F.col("submission_type") == EXTENSION) & known("submitted_date"))
    regulatory = regulatory.groupBy("trial_alias", F.col("country_name").alias("country")).agg(best.alias("submission"))
    lanes = fastest_lanes(timelines).withColumnRenamed("country_name", "country")

    checked = lots.join(destinations, "batch_lot", "left").join(technical, ["trial_alias", "material"], "left")
    checked = checked.join(regulatory, ["trial_alias", "country"], "left").join(lanes, "country", "left")
    yes = lambda condition: F.coalesce(condition, F.lit(False))
    passed, allowed = yes(F.col("evaluation.outcome") == "Passed"), yes(F.col("submission.approved"))
    in_time = yes(F.col("lead_days") <= F.col("days_until_expiry"))
    pending = F.when(F.col("evaluation").isNull() | (F.col("pending.evaluation_date") > F.col("evaluation.evaluation_date")), F.col("pending.evaluation_number"))
    evidence = {"destination": "country", "evaluation": "evaluation", "submission": "submission", "lane": "lead_days"}
    missing = F.array_compact(F.array(*[F.when(F.col(column).isNull(), F.lit(name)) for name, column in evidence.items()]))
    return checked.select(
        "batch_lot",
        "trial_alias",
        "material",
        "expiry_date",
        "days_until_expiry",
        "country",
        "evaluation.evaluation_number",
        F.col("evaluation.outcome").alias("evaluation_outcome"),
        pending.alias("pending_evaluation"),
        "submission.submission_number",
        "submission.submission_status",
        "fastest_lane",
        "lead_days",
        missing.alias("missing"),
        (passed & allowed & in_time).alias("extendable"),
    )
