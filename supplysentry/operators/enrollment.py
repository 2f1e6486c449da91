"""Demand projected from recent enrollment instead of visits, and the stock-outs it leads to.

Demand per trial is new patients per month over the last complete calendar
months before ``as_of``'s month (months a site has not reported yet are
empty and are skipped, not read as zero), turned into packages per week
with the same policy constants as the visit-based detector.  Stock, cover,
grading and action texts are the shortfall detector's own steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, utc_date
from supplysentry.functions.measures import safe_ratio, with_default
from supplysentry.operators import shortfall as sf
from supplysentry.operators.visits import enrollment_months
from supplysentry.policy import DEFAULT_POLICY, Policy

ENROLLMENT_SHORTFALL_COLUMNS = [
    "alert_type",
    "severity",
    "trial_alias",
    "location",
    "material_description",
    "current_quantity",
    "monthly_enrollment",
    "weekly_consumption_rate",
    "weeks_until_stockout",
    "projected_shortage_date",
    "recommended_action",
]


def enrollment_demand(enrollment: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per trial: patients enrolled per reported month in the look-back months and the weekly package rate."""
    today = utc_date(as_of_column(as_of))
    current = F.year(today) * 12 + F.month(today) - 1
    months = enrollment_months(enrollment)
    index = F.col("year") * 12 + F.col("month") - 1
    recent = months.where((index >= current - policy.lookback_months) & (index < current))
    per_trial = recent.groupBy("trial_alias").agg(
        F.sum("enrolled").alias("enrolled"),
        F.count_distinct("year", "month").alias("reported_months"),
    )
    monthly = safe_ratio(F.col("enrolled"), F.col("reported_months"))
    return per_trial.select(
        "trial_alias",
        "enrolled",
        "reported_months",
        monthly.alias("monthly_enrollment"),
        (monthly * F.lit(float(policy.packages_per_visit)) / F.lit(float(policy.weeks_per_month))).alias(
            "weekly_consumption_rate"
        ),
    )


def projected_demand(enrollment: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`enrollment_demand` for every trial in ``enrollment``, whatever its stock.

    A trial without a reported month in the look-back months has no monthly enrollment
    and the default weekly rate, as in the stock-out predictions.
    """
    trials = enrollment.select("trial_alias").distinct()
    demand = enrollment_demand(enrollment, as_of, policy).withColumnRenamed("trial_alias", "_trial")
    return trials.join(demand, F.col("trial_alias").eqNullSafe(F.col("_trial")), "left").select(
        "trial_alias",
        F.coalesce("enrolled", F.lit(0)).alias("enrolled"),
        F.coalesce("reported_months", F.lit(0)).alias("reported_months"),
        "monthly_enrollment",
        with_default(F.col("weekly_consumption_rate"), float(policy.default_weekly_rate)).alias("weekly_consumption_rate"),
    )


def enrollment_shortfall(enrollment: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock groups that run out within the horizon at their trial's enrollment rate (default rate without enrollment)."""
    as_of = as_of_column(as_of)
    demand = enrollment_demand(enrollment, as_of, policy).select(
        "trial_alias",
        F.lit(None).cast("long").alias("total_patients"),
        F.col("monthly_enrollment").alias("visits_per_month"),
        "weekly_consumption_rate",
    )
    joined = sf.stock_with_demand(sf.in_stock(sf.stock_on_hand(inventory)), demand)
    covered = sf.with_weeks_until_stockout(joined, policy)
    scored = sf.score_shortfall(sf.running_out(covered, policy), as_of, policy)
    return scored.withColumnRenamed("visits_per_month", "monthly_enrollment").select(*ENROLLMENT_SHORTFALL_COLUMNS)
