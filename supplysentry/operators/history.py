"""Alerts of many runs in one job, and comparisons between runs.

A run is identified by its instant ``as_of``; ``runs`` is the list of run
instants (see :func:`supplysentry.functions.dates.daily_runs`), a parameter
whose length bounds every per-row expansion.  The
inputs are replayed unchanged under each run's clock.

Nothing is computed once per run.  Expiry: the allocation-inventory join
runs once, and each pair is expanded only over the runs on which it alerts:
its days to expiry only fall as the clock moves, so it alerts on a suffix
of the sorted runs, whose start is computed arithmetically for daily runs
(a slice of the run array, no per-element lambda).  Demand: visits are reduced to small per-(trial,
day) histograms -- visits per day, patients by their latest visit day and
months by their latest visit day -- and each histogram row is expanded over
the runs whose look-back window contains that day.  Summing per (trial, run)
then gives exactly the per-run visit, distinct-patient and active-month
counts without a join to a calendar.  Stock is aggregated once and expanded
over the runs before the equi-join to demand on (trial, run).

Questions about single alerts over time (when first seen, when worse, in which
episodes) are answered from timelines: one row per alert with an array that has
one entry per day.  An expiry alert's timeline follows from its earliest expiry
date, so alerts are reduced before they are spread over the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import datetime as dt

from supplysentry.functions.dates import (
    MICROS_PER_DAY,
    date_start_micros,
    days_until,
    epoch_micros,
    evenly_daily,
    floor_div,
    lookback_cutoff,
    month_key,
    parse_iso_date_strict,
    runs_column,
    utc_date,
)
from supplysentry.functions.grading import rank_severity, severity_rank
from supplysentry.functions.measures import safe_ratio
from supplysentry.operators import alerts as al
from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf
from supplysentry.policy import ALERT_TYPES, CRITICAL, DEFAULT_POLICY, EXPIRY_ALERT, HIGH, MEDIUM, Policy

RUN_COLUMNS = ["as_of", "run_date"]


def alerting_runs(expiry_date: Column, runs: list[dt.datetime], horizon_days: int) -> Column:
    """The runs (a suffix of the sorted ``runs``) at which a lot expiring on ``expiry_date`` is within the horizon.

    days_until_expiry > horizon exactly when the run instant is at or before
    expiry 00:00 UTC minus (horizon + 1) days; those runs come first.
    """
    ordered = sorted(runs)
    n = len(ordered)
    array = runs_column(ordered)
    threshold = date_start_micros(expiry_date) - F.lit((horizon_days + 1) * MICROS_PER_DAY)
    if evenly_daily(ordered):
        before = floor_div(threshold - F.lit(epoch_micros(ordered[0])), MICROS_PER_DAY) + 1
        skipped = F.greatest(F.lit(0), F.least(F.lit(n), before)).cast("int")
    else:
        skipped = F.size(F.filter(array, lambda t: F.unix_micros(t) <= threshold))
    return F.slice(array, skipped + 1, F.lit(n) - skipped)


def expiring_pairs(allocations: DataFrame, inventory: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open allocations with the inventory rows of their lot that alert on any of ``runs``."""
    dated = ex.dated_inventory(inventory)
    # A row alerts on some run exactly when it alerts on the latest one.
    lots = dated.where(days_until(F.col("expiry_date"), F.lit(max(runs))) <= policy.expiry_horizon_days)
    return ex.allocated_lots(ex.open_orders(allocations, policy), lots)


def expiry_history(allocations: DataFrame, inventory: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expiry alerts of every run in ``runs``, with ``as_of`` and ``run_date`` columns."""
    horizon = policy.expiry_horizon_days
    per_run = (
        expiring_pairs(allocations, inventory, runs, policy).withColumn("as_of", F.explode(alerting_runs(F.col("expiry_date"), runs, horizon)))
        .withColumn("days_until_expiry", days_until(F.col("expiry_date"), F.col("as_of")))
        .withColumn("run_date", utc_date(F.col("as_of")))
    )
    return ex.score_expiry(per_run, policy).select(*ex.EXPIRY_ALERT_COLUMNS, *RUN_COLUMNS)


def demand_history(visits: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per trial and run: total_patients, total_visits, active_months, visits_per_month and the weekly rate.

    Exactly :func:`supplysentry.operators.shortfall.trial_demand` at each run.
    """
    months = policy.lookback_months
    earliest = lookback_cutoff(F.lit(min(runs)), months)
    run_array = runs_column(runs)
    day = parse_iso_date_strict(F.col("visit_date"), "visit_date")
    dated = visits.select("trial_alias", "patient", day.alias("visit_day"), month_key(day).alias("_month")).where(
        F.col("visit_day") >= earliest
    )
    # One scan, one shuffle: visits per (trial, day), latest day per (trial, patient)
    # and per (trial, month), told apart by grouping id.
    sets = dated.groupingSets(
        [["trial_alias", "visit_day"], ["trial_alias", "patient"], ["trial_alias", "_month"]],
        "trial_alias",
        "visit_day",
        "patient",
        "_month",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(dated["visit_day"]).alias("_latest"),
    )
    # grouping ids over (trial_alias, visit_day, patient, _month): a set's own columns are bits 0.
    day_set, patient_set, month_set = 0b0011, 0b0101, 0b0110
    gid = F.col("_gid")
    histogram = sets.where(
        (gid == day_set) | (gid == month_set) | ((gid == patient_set) & F.col("patient").isNotNull())
    ).select(
        "trial_alias",
        F.when(gid == day_set, F.col("visit_day")).otherwise(F.col("_latest")).alias("visit_day"),
        F.when(gid == day_set, F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("visits"),
        (gid == patient_set).cast("long").alias("patients"),
        (gid == month_set).cast("long").alias("months"),
    )
    # Histogram rows are per (trial, day), few enough for a per-element filter.
    covering_runs = F.filter(run_array, lambda t: F.col("visit_day") >= lookback_cutoff(t, months))
    per_run = (
        histogram.groupBy("trial_alias", "visit_day")
        .agg(F.sum("visits").alias("visits"), F.sum("patients").alias("patients"), F.sum("months").alias("months"))
        .withColumn("as_of", F.explode(covering_runs))
        .groupBy("trial_alias", "as_of")
        .agg(
            F.sum("patients").alias("total_patients"),
            F.sum("visits").alias("total_visits"),
            F.sum("months").alias("active_months"),
        )
        .withColumn("visits_per_month", safe_ratio(F.col("total_visits"), F.col("active_months")))
    )
    return sf.with_weekly_rate(per_run, policy)


def shortfall_history(visits: DataFrame, inventory: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shortfall predictions of every run in ``runs``, with ``as_of`` and ``run_date`` columns."""
    demand = demand_history(visits, runs, policy).select(
        F.col("trial_alias").alias("_trial"),
        F.col("as_of").alias("_as_of"),
        "total_patients",
        "visits_per_month",
        "weekly_consumption_rate",
    )
    stock = sf.in_stock(sf.stock_on_hand(inventory)).withColumn("as_of", F.explode(runs_column(runs)))
    joined = stock.join(
        demand,
        stock["trial_alias"].eqNullSafe(demand["_trial"]) & (stock["as_of"] == demand["_as_of"]),
        "left",
    ).select(
        "trial_alias",
        "location",
        "material",
        F.col("total_stock").cast("double").alias("total_stock"),
        "total_patients",
        "visits_per_month",
        "weekly_consumption_rate",
        "as_of",
    )
    short = sf.running_out(sf.with_weeks_until_stockout(joined, policy), policy)
    scored = sf.score_shortfall(short, F.col("as_of"), policy).withColumn("run_date", utc_date(F.col("as_of")))
    return scored.select(*sf.SHORTFALL_COLUMNS, *RUN_COLUMNS)


def alert_history(
    allocations: DataFrame, inventory: DataFrame, visits: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Both detectors at every run, in the findings layout plus ``order_id``, ``as_of`` and ``run_date``."""
    return al.alerts_union(
        expiry_history(allocations, inventory, runs, policy),
        shortfall_history(visits, inventory, runs, policy),
        keep_order_id=True,
    )


def with_identity(alerts: DataFrame) -> DataFrame:
    """Ensure ``order_id`` (taken from details when absent) and add ``severity_rank``."""
    with_order = alerts if "order_id" in alerts.columns else al.with_order_id(alerts)
    return with_order.withColumn("severity_rank", severity_rank(F.col("severity")))


def timelines(history: DataFrame) -> DataFrame:
    """One row per alert identity in ``history`` with ``days``: its run dates in order, each with the most urgent severity rank.

    The array is at most as long as the range of runs.
    """
    daily = with_identity(history).groupBy(*al.IDENTITY_COLUMNS, "run_date").agg(F.max("severity_rank").alias("rank"))
    return daily.groupBy(*al.IDENTITY_COLUMNS).agg(F.array_sort(F.collect_list(F.struct("run_date", "rank"))).alias("days"))


def expiry_timelines(allocations: DataFrame, inventory: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`timelines` of the expiry alerts of daily ``runs``, without a row per alert and day.

    Of all rows that share an identity, the one that expires first alerts whenever any of
    them does, and is the most urgent.
    """
    shared = [c for c in al.IDENTITY_COLUMNS if c != "alert_type"]
    earliest = expiring_pairs(allocations, inventory, runs, policy).groupBy(*shared).agg(F.min("expiry_date").alias("expiry_date"))
    expiry = F.col("expiry_date")

    def day(run: Column) -> Column:
        severity = ex.expiry_severity(days_until(expiry, run), policy)
        return F.struct(utc_date(run).alias("run_date"), severity_rank(severity).alias("rank"))

    days = F.transform(alerting_runs(expiry, runs, policy.expiry_horizon_days), day)
    return earliest.select(F.lit(EXPIRY_ALERT).alias("alert_type"), *shared, days.alias("days"))


def alert_timelines(
    allocations: DataFrame, inventory: DataFrame, visits: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """:func:`timelines` of both detectors over daily ``runs``."""
    short = shortfall_history(visits, inventory, runs, policy)
    for missing in ("batch_lot", "order_id"):
        short = short.withColumn(missing, F.lit(None).cast("string"))
    return expiry_timelines(allocations, inventory, runs, policy).unionByName(timelines(short))


def first_seen(alerts: DataFrame) -> DataFrame:
    """Per alert of ``alerts`` (:func:`timelines`): first and last run date, and the number of run dates."""
    return alerts.select(
        *al.IDENTITY_COLUMNS,
        F.element_at("days", 1)["run_date"].alias("first_run_date"),
        F.element_at("days", -1)["run_date"].alias("last_run_date"),
        F.size("days").cast("long").alias("days_alerted"),
    )


def severity_escalations(alerts: DataFrame) -> DataFrame:
    """Alerts and run dates of ``alerts`` (:func:`timelines`) where the severity is more urgent than on the previous day."""
    earlier, later = F.slice("days", 1, F.size("days") - 1), F.slice("days", 2, F.size("days") - 1)
    steps = alerts.select(*al.IDENTITY_COLUMNS, F.explode(F.arrays_zip(earlier.alias("earlier"), later.alias("later"))).alias("step"))
    steps = steps.select(*al.IDENTITY_COLUMNS, "step.earlier", "step.later")
    worse = (F.col("earlier.run_date") == F.date_sub("later.run_date", 1)) & (F.col("later.rank") > F.col("earlier.rank"))
    return steps.where(worse).select(
        *al.IDENTITY_COLUMNS,
        F.col("later.run_date").alias("run_date"),
        rank_severity(F.col("earlier.rank")).alias("from_severity"),
        rank_severity(F.col("later.rank")).alias("to_severity"),
    )


def episodes(alerts: DataFrame) -> DataFrame:
    """Unbroken runs of alerting days of ``alerts`` (:func:`timelines`), one row each.

    Returns the identity with ``episode`` (1 for the alert's first), ``first_run_date``,
    ``last_run_date``, ``days`` and ``worst_severity``.
    """
    starts = lambda d, i: F.coalesce(F.get("days", i - 1)["run_date"] != F.date_sub(d["run_date"], 1), F.lit(True))
    ends = lambda d, i: F.coalesce(F.get("days", i + 1)["run_date"] != F.date_add(d["run_date"], 1), F.lit(True))
    spans = F.arrays_zip(F.filter("days", starts).alias("first"), F.filter("days", ends).alias("last"))
    found = alerts.select(*al.IDENTITY_COLUMNS, "days", F.posexplode(spans).alias("place", "span"))
    found = found.select(*al.IDENTITY_COLUMNS, "days", "place", F.col("span.first.run_date").alias("first"), F.col("span.last.run_date").alias("last"))
    worst = F.array_max(F.transform("days", lambda d: F.when(d["run_date"].between(F.col("first"), F.col("last")), d["rank"])))
    return found.select(
        *al.IDENTITY_COLUMNS,
        (F.col("place") + 1).alias("episode"),
        F.col("first").alias("first_run_date"),
        F.col("last").alias("last_run_date"),
        (F.date_diff("last", "first") + 1).alias("days"),
        rank_severity(worst).alias("worst_severity"),
    )


def new_and_resolved(history: DataFrame, previous: Column, current: Column) -> DataFrame:
    """Identities present in exactly one of two runs: NEW (only current) or RESOLVED (only previous)."""
    per_identity = (
        with_identity(history)
        .groupBy(*al.IDENTITY_COLUMNS)
        .agg(
            F.max((F.col("as_of") == current).cast("int")).alias("_in_current"),
            F.max((F.col("as_of") == previous).cast("int")).alias("_in_previous"),
            F.max("severity_rank").alias("_rank"),
        )
    )
    return per_identity.where(F.col("_in_current") + F.col("_in_previous") == 1).select(
        *al.IDENTITY_COLUMNS,
        F.when(F.col("_in_current") == 1, F.lit("NEW")).otherwise(F.lit("RESOLVED")).alias("change"),
        rank_severity(F.col("_rank")).alias("severity"),
    )


def daily_counts(history: DataFrame, run_dates: Column) -> DataFrame:
    """Per run date in ``run_dates`` and alert type, counts by severity; zero rows are present."""
    counts = history.groupBy("run_date", "alert_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical"),
        F.count_if(F.col("severity") == HIGH).alias("high"),
        F.count_if(F.col("severity") == MEDIUM).alias("medium"),
    )
    spark = history.sparkSession
    # One row per run date and alert type, generated from the parameters (not the data).
    skeleton = spark.range(1).select(
        F.explode(run_dates).alias("run_date"),
    ).select("run_date", F.explode(F.array(*[F.lit(t) for t in ALERT_TYPES])).alias("alert_type"))
    # ``counts`` has at most one row per run date and type, the same bound as the skeleton.
    joined = skeleton.join(F.broadcast(counts), ["run_date", "alert_type"], "left")
    return joined.select(
        "run_date",
        "alert_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total", "critical", "high", "medium")],
    )


def latest_per_alert(findings: DataFrame) -> DataFrame:
    """Latest state of each alert identity across the runs of a findings table.

    Two aggregations, no window: per identity and run the most urgent
    severity, the smallest days to expiry and the weeks of cover; then per
    identity the values of its latest run and the number of runs.
    """
    per_run = (
        with_identity(findings)
        .groupBy(*al.IDENTITY_COLUMNS, "run_timestamp")
        .agg(
            F.max("severity_rank").alias("rank"),
            F.min("days_until_expiry").alias("days_until_expiry"),
            F.min("weeks_until_stockout").alias("weeks_until_stockout"),
        )
    )
    latest = per_run.groupBy(*al.IDENTITY_COLUMNS).agg(
        F.max_by(F.struct("run_timestamp", "rank", "days_until_expiry", "weeks_until_stockout"), F.col("run_timestamp")).alias("_last"),
        F.count(F.lit(1)).alias("runs"),
    )
    return latest.select(
        *al.IDENTITY_COLUMNS,
        F.col("_last.run_timestamp").alias("last_run"),
        rank_severity(F.col("_last.rank")).alias("severity"),
        F.col("_last.days_until_expiry").alias("days_until_expiry"),
        F.col("_last.weeks_until_stockout").alias("weeks_until_stockout"),
        "runs",
    )
