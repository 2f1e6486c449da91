"""Visit and enrollment analytics beyond the shortfall detector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, month_key, utc_date
from supplysentry.operators.shortfall import with_visit_month


def monthly_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits and distinct patients per trial and calendar month over the whole history."""
    months = with_visit_month(visits).where(F.col("visit_day").isNotNull())
    return months.groupBy("trial_alias", F.col("month_key").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient").alias("patients")
    )


def enrollment_months(enrollment: DataFrame) -> DataFrame:
    """One row per (trial, site, year, month) from the packed twelve-month enrollment text.

    Field k of ``months`` (comma-separated, trimmed) is month k; only
    non-negative integers give a row.
    """
    exploded = enrollment.select(
        "trial_alias", "site", "year", "country", F.posexplode(F.split(F.col("months"), ",")).alias("_pos", "_field")
    )
    field = F.trim(F.col("_field"))
    return exploded.where(field.rlike(r"^[0-9]+$") & (F.col("_pos") < 12)).select(
        "trial_alias",
        "site",
        "year",
        (F.col("_pos") + 1).cast("int").alias("month"),
        "country",
        field.cast("long").alias("enrolled"),
    )


def approx_distinct_patients(visits: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per trial: exact visit count and a HyperLogLog++ estimate of distinct patients."""
    return visits.groupBy("trial_alias").agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("patient", relative_sd).alias("approx_patients")
    )


# Training months t = 0..11 of the trend fit; their sum and sum of squares.
TREND_MONTHS = 12
_SUM_T = TREND_MONTHS * (TREND_MONTHS - 1) // 2
_SUM_T2 = (TREND_MONTHS - 1) * TREND_MONTHS * (2 * TREND_MONTHS - 1) // 6


def _month_index(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def visit_rate_trend_forecast(visits: DataFrame, as_of, horizon: int = 3) -> DataFrame:
    """Least-squares line through each trial's monthly visits and its forecast for the next months.

    Training months are the 12 complete calendar months before as_of's month
    (t = 0 oldest .. 11, months without visits count 0); the fit uses the
    closed form over per-trial sums, so it is one aggregation.
    """
    current = _month_index(utc_date(as_of_column(as_of)))
    dated = with_visit_month(visits).where(F.col("visit_day").isNotNull())
    t = _month_index(F.col("visit_day")) - (current - TREND_MONTHS)
    training = dated.select("trial_alias", t.alias("t")).where((F.col("t") >= 0) & (F.col("t") < TREND_MONTHS))
    sums = training.groupBy("trial_alias").agg(F.count(F.lit(1)).cast("double").alias("sy"), F.sum("t").cast("double").alias("sty"))
    n = float(TREND_MONTHS)
    slope = (F.lit(n) * F.col("sty") - F.lit(float(_SUM_T)) * F.col("sy")) / F.lit(n * _SUM_T2 - _SUM_T * _SUM_T)
    intercept = (F.col("sy") - F.col("slope") * F.lit(float(_SUM_T))) / F.lit(n)
    fitted = sums.withColumn("slope", slope).withColumn("intercept", intercept)
    steps = F.explode(F.sequence(F.lit(TREND_MONTHS), F.lit(TREND_MONTHS + horizon - 1)))
    ahead = fitted.select("trial_alias", "slope", "intercept", steps.alias("t"))
    month_start = F.make_date((F.col("_idx") / 12).cast("int"), (F.pmod(F.col("_idx"), F.lit(12)) + 1).cast("int"), F.lit(1))
    return (
        ahead.withColumn("_idx", current - TREND_MONTHS + F.col("t"))
        .select(
            "trial_alias",
            month_key(month_start).alias("month"),
            (F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast_visits"),
            "slope",
        )
    )
