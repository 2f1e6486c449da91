"""Visit and enrollment analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplysentry.functions.dates import daily_runs
from supplysentry.operators import demand as de
from supplysentry.operators import visits as vi
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import ENROLLMENT, VISITS, read_table


def monthly_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct patients per trial and month over the whole history."""
    return vi.monthly_visit_counts(read_table(spark, VISITS, tables_dir))


def enrollment_months_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed twelve-month enrollment text as one row per site, year and month."""
    return vi.enrollment_months(read_table(spark, ENROLLMENT, tables_dir))


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per trial."""
    return vi.approx_distinct_patients(read_table(spark, VISITS, tables_dir))


def visit_rate_trend_forecast(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Linear trend of monthly visits per trial and the next three months' forecast."""
    return vi.visit_rate_trend_forecast(read_table(spark, VISITS, tables_dir), as_of)


def demand_known_at_run(
    spark: SparkSession, tables_dir: str, start_date="2025-10-15", end_date="2025-11-13", hour: int = 8, minute: int = 0, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """How far each daily run misjudged a trial's demand, as some visits were entered only later."""
    return de.demand_known_at_run(read_table(spark, VISITS, tables_dir), daily_runs(start_date, end_date, hour, minute), policy)


def demand_change_points(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """When each trial's weekly visits moved to a new level during the last 52 weeks."""
    return de.demand_change_points(read_table(spark, VISITS, tables_dir), as_of)


DEMAND_KNOWN_AT_RUN_SQL = f"""WITH {sq.daily_runs_cte('2025-10-15', '2025-11-13')},
counted AS (
    SELECT CAST(r.as_of AS DATE) AS run_date, v.trial_alias, v.visit_date[1:7] AS month, v.entered_at <= r.as_of AS known
    FROM runs r JOIN patient_status_and_treatment_report v
      ON CAST(v.visit_date AS DATE) >= CAST(CAST(r.as_of AS DATE) - INTERVAL 3 MONTH AS DATE)
     AND (v.entered_at <= r.as_of OR CAST(v.visit_date AS DATE) <= CAST(r.as_of AS DATE))
)
SELECT run_date, trial_alias, count(*) FILTER (WHERE known) AS known_visits, count(*) FILTER (WHERE NOT known) AS missed_visits,
       CAST(count(*) FILTER (WHERE known) AS DOUBLE) / nullif(count(DISTINCT month) FILTER (WHERE known), 0) * 2.0 / 4.33 AS known_rate,
       CAST(count(*) AS DOUBLE) / count(DISTINCT month) * 2.0 / 4.33 AS full_rate
FROM counted GROUP BY run_date, trial_alias"""

MONTHLY_VISIT_COUNTS_SQL = """
SELECT trial_alias, strftime(CAST(strptime(visit_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month, count(*) AS visits,
       count(DISTINCT patient) AS patients
FROM patient_status_and_treatment_report WHERE visit_date IS NOT NULL GROUP BY ALL"""

ENROLLMENT_MONTHS_UNPACK_SQL = """
WITH f AS (
    SELECT trial_alias, site, year, country, trim(unnest(string_split(months, ','))) AS field,
           generate_subscripts(string_split(months, ','), 1) AS month
    FROM enrollment_rate_report
)
SELECT trial_alias, site, year, CAST(month AS INTEGER) AS month, country, CAST(field AS BIGINT) AS enrolled
FROM f WHERE regexp_full_match(field, '[0-9]+') AND month <= 12"""

VISIT_RATE_TREND_FORECAST_SQL = f"""
WITH v AS (
    SELECT trial_alias, CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS d
    FROM patient_status_and_treatment_report WHERE visit_date IS NOT NULL
), months AS (
    SELECT CAST(date_trunc('month', CAST({sq.AS_OF} AS DATE)) - INTERVAL (12 - t) MONTH AS DATE) AS m, t FROM range(12) r(t)
), trials AS (
    SELECT DISTINCT v.trial_alias FROM v JOIN months ON date_trunc('month', v.d) = months.m
), y AS (
    SELECT tr.trial_alias, months.t, (SELECT count(*) FROM v WHERE v.trial_alias IS NOT DISTINCT FROM tr.trial_alias
                                       AND date_trunc('month', v.d) = months.m) AS y
    FROM trials tr, months
), fit AS (
    SELECT trial_alias, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM y GROUP BY trial_alias
)
SELECT trial_alias, strftime(CAST(date_trunc('month', CAST({sq.AS_OF} AS DATE)) + INTERVAL (k) MONTH AS DATE), '%Y-%m') AS month,
       intercept + slope * (12 + k) AS forecast_visits, slope
FROM fit, range(3) r(k)"""
