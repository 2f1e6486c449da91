"""Shortfall predictions: stock that runs out within the horizon at the recent visit rate.

Plan shape: visits are filtered to the look-back window and aggregated per
trial (exact distinct counts, map-side partial aggregation first); inventory
is aggregated per (trial, warehouse, material) and filtered to positive
stock.  Both aggregates happen before the join, so the join moves one row
per group, and the per-trial demand side is small enough for adaptive
execution to broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import (
    add_weeks_date,
    as_of_column,
    lookback_cutoff,
    month_key,
    parse_iso_date_strict,
)
from supplysentry.functions.grading import severity
from supplysentry.functions.measures import QUANTITY_TYPE, quantity, safe_ratio, weeks_of_cover
from supplysentry.functions.messages import shortfall_action
from supplysentry.policy import DEFAULT_POLICY, SHORTFALL_PREDICTION, Policy

SHORTFALL_COLUMNS = [
    "alert_type",
    "severity",
    "trial_alias",
    "location",
    "material_description",
    "current_quantity",
    "weekly_consumption_rate",
    "weeks_until_stockout",
    "projected_shortage_date",
    "total_patients",
    "visits_per_month",
    "recommended_action",
]


def visit_day(visits: DataFrame) -> Column:
    """Strictly parsed visit date; a non-null value that is not yyyy-MM-dd fails the job."""
    return parse_iso_date_strict(F.col("visit_date"), "visit_date")


def with_visit_month(visits: DataFrame) -> DataFrame:
    """Add ``visit_day`` (strict parse) and its ``month_key`` (yyyy-MM)."""
    return visits.withColumn("visit_day", visit_day(visits)).withColumn("month_key", month_key(F.col("visit_day")))


def recent_visits(visits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visits on or after as_of's date minus the look-back months; no upper bound.

    Every visit date is parsed strictly, so one bad date anywhere fails the job.
    """
    cutoff = lookback_cutoff(as_of_column(as_of), policy.lookback_months)
    return visits.where(visit_day(visits) >= cutoff)


def visit_consumption(visits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per trial: distinct patients, visits and visits per active calendar month in the window.

    Trials are grouped by exact text (NULL is a group of its own).  A NULL
    patient counts as a visit but not as a patient.  Counts are exact.
    """
    cutoff = lookback_cutoff(as_of_column(as_of), policy.lookback_months)
    window = (
        visits.select("trial_alias", "patient", visit_day(visits).alias("visit_day"))
        .where(F.col("visit_day") >= cutoff)
        .select("trial_alias", "patient", month_key(F.col("visit_day")).alias("month_key"))
    )
    return (
        window.groupBy("trial_alias")
        .agg(
            F.count_distinct("patient").alias("total_patients"),
            F.count(F.lit(1)).alias("total_visits"),
            F.count_distinct("month_key").alias("active_months"),
        )
        .withColumn("visits_per_month", safe_ratio(F.col("total_visits"), F.col("active_months")))
    )


def visits_per_month_ratio(visits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visits per active month for every trial seen in the visit table, NULL when it has none in the window.

    One pass: conditional counts over the whole table, so trials without recent
    visits keep a row with zero counts.
    """
    cutoff = lookback_cutoff(as_of_column(as_of), policy.lookback_months)
    day = visit_day(visits)
    in_window = day >= cutoff
    return (
        visits.select("trial_alias", in_window.alias("_in"), month_key(day).alias("_month"))
        .groupBy("trial_alias")
        .agg(
            F.count_if(F.coalesce(F.col("_in"), F.lit(False))).alias("total_visits"),
            F.count_distinct(F.when(F.col("_in"), F.col("_month"))).alias("active_months"),
        )
        .withColumn("visits_per_month", safe_ratio(F.col("total_visits"), F.col("active_months")))
    )


def with_weekly_rate(consumption: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``packages_per_month`` and ``weekly_consumption_rate``, computed in that order as doubles."""
    return consumption.withColumn(
        "packages_per_month", F.col("visits_per_month") * F.lit(float(policy.packages_per_visit))
    ).withColumn("weekly_consumption_rate", F.col("packages_per_month") / F.lit(float(policy.weeks_per_month)))


def trial_demand(visits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-trial demand: consumption counts plus the weekly package rate."""
    return with_weekly_rate(visit_consumption(visits, as_of, policy), policy)


def stock_on_hand(inventory: DataFrame) -> DataFrame:
    """Exact total stock per (trial, warehouse, material); NULL quantities are skipped.

    Nothing is filtered: expired and undated lots count as stock.
    """
    return inventory.groupBy(
        F.col("trial_alias"),
        F.col("warehouse_name").alias("location"),
        F.col("description").alias("material"),
    ).agg(F.sum(quantity(F.col("actual_qty"))).cast(QUANTITY_TYPE).alias("total_stock"))


def in_stock(stock: DataFrame) -> DataFrame:
    """Stock groups whose total is above zero; zero, negative and NULL totals never alert."""
    return stock.where(F.col("total_stock") > 0)


def stock_with_demand(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Left join of stock groups to their trial's demand; NULL trial matches NULL trial.

    Every warehouse and material of a trial carries the whole trial's rate.
    """
    d = demand.select(
        F.col("trial_alias").alias("_trial"),
        "total_patients",
        "visits_per_month",
        "weekly_consumption_rate",
    )
    joined = stock.join(d, stock["trial_alias"].eqNullSafe(d["_trial"]), "left")
    return joined.select(
        "trial_alias",
        "location",
        "material",
        F.col("total_stock").cast("double").alias("total_stock"),
        "total_patients",
        "visits_per_month",
        "weekly_consumption_rate",
        *[c for c in stock.columns if c not in {"trial_alias", "location", "material", "total_stock"}],
    )


def with_weeks_until_stockout(joined: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace a missing rate by the default and add ``weeks_until_stockout`` (no horizon filter)."""
    rate = F.coalesce(F.col("weekly_consumption_rate"), F.lit(float(policy.default_weekly_rate)))
    return joined.withColumn("weekly_consumption_rate", rate).withColumn(
        "weeks_until_stockout", weeks_of_cover(F.col("total_stock"), F.col("weekly_consumption_rate"))
    )


def running_out(covered: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Groups that run out in strictly fewer weeks than the horizon."""
    return covered.where(F.col("weeks_until_stockout") < F.lit(float(policy.stockout_horizon_weeks)))


def shortfall_severity(weeks: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """CRITICAL under 2 weeks, HIGH under 4, else MEDIUM; decided on the unrounded value."""
    return severity(weeks, policy.stockout_critical_weeks, policy.stockout_high_weeks)


def score_shortfall(short: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grade running-out groups and shape them as shortfall predictions; other columns are kept."""
    sev = shortfall_severity(F.col("weeks_until_stockout"), policy)
    known = {
        "trial_alias",
        "location",
        "material",
        "total_stock",
        "total_patients",
        "visits_per_month",
        "weekly_consumption_rate",
        "weeks_until_stockout",
    }
    return short.select(
        F.lit(SHORTFALL_PREDICTION).alias("alert_type"),
        sev.alias("severity"),
        "trial_alias",
        "location",
        F.col("material").alias("material_description"),
        F.col("total_stock").alias("current_quantity"),
        "weekly_consumption_rate",
        "weeks_until_stockout",
        add_weeks_date(as_of, F.col("weeks_until_stockout")).alias("projected_shortage_date"),
        "total_patients",
        "visits_per_month",
        shortfall_action(sev, F.col("trial_alias"), F.col("location"), F.col("weeks_until_stockout")).alias(
            "recommended_action"
        ),
        *[c for c in short.columns if c not in known],
    )


def weeks_until_stockout(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weeks of cover of every in-stock group at its trial's rate (default rate when no recent visits)."""
    demand = trial_demand(visits, as_of, policy)
    return with_weeks_until_stockout(stock_with_demand(in_stock(stock_on_hand(inventory)), demand), policy)


def shortfall_predictions(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One prediction per (trial, warehouse, material) group that runs out within the horizon.

    A trial with no visit in the window uses the default weekly rate and
    reports NULL ``total_patients`` and ``visits_per_month``.
    """
    as_of = as_of_column(as_of)
    covered = weeks_until_stockout(visits, inventory, as_of, policy)
    return score_shortfall(running_out(covered, policy), as_of, policy).select(*SHORTFALL_COLUMNS)
