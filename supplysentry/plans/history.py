"""Jobs over a range of daily runs, replaying the given tables under each run's clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, daily_runs, to_utc_datetime
from supplysentry.operators import alerts as al
from supplysentry.operators import history as hi
from supplysentry.plans import HISTORY_END, HISTORY_START, SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import read_monitoring_inputs


def history_alerts(spark: SparkSession, tables_dir: str, runs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both detectors at every run instant of ``runs``."""
    inputs = read_monitoring_inputs(spark, tables_dir)
    return hi.alert_history(inputs.allocations, inputs.inventory, inputs.visits, runs, policy)


def history_timelines(spark: SparkSession, tables_dir: str, start_date, end_date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each alert of the daily runs with its alerting days."""
    inputs = read_monitoring_inputs(spark, tables_dir)
    return hi.alert_timelines(inputs.allocations, inputs.inventory, inputs.visits, daily_runs(start_date, end_date), policy)


def daily_alert_history(
    spark: SparkSession,
    tables_dir: str,
    start_date=HISTORY_START,
    end_date=HISTORY_END,
    hour: int = 8,
    minute: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The alerts that daily runs at hour:minute UTC would raise from ``start_date`` to ``end_date``.

    Later visits and the unchanged stock count on every day, since the
    tables are replayed as given.
    """
    history = history_alerts(spark, tables_dir, daily_runs(start_date, end_date, hour, minute), policy)
    return history.select("run_date", *al.ALERT_COLUMNS)


def alert_first_seen(spark: SparkSession, tables_dir: str, start_date=HISTORY_START, end_date=HISTORY_END, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each alert first and last appeared over the daily runs, and on how many days."""
    return hi.first_seen(history_timelines(spark, tables_dir, start_date, end_date, policy))


def new_and_resolved_alerts(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alerts that appear (NEW) or disappear (RESOLVED) between the run a day before ``as_of`` and the run at ``as_of``."""
    current_dt = to_utc_datetime(as_of)
    previous_dt = current_dt - dt.timedelta(days=1)
    current, previous = as_of_column(current_dt), as_of_column(previous_dt)
    history = history_alerts(spark, tables_dir, [previous_dt, current_dt], policy)
    return hi.new_and_resolved(history, previous, current)


def severity_escalations(spark: SparkSession, tables_dir: str, start_date=HISTORY_START, end_date=HISTORY_END, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alerts whose severity worsened from one daily run to the next."""
    return hi.severity_escalations(history_timelines(spark, tables_dir, start_date, end_date, policy))


def alert_episodes(spark: SparkSession, tables_dir: str, start_date=HISTORY_START, end_date=HISTORY_END, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unbroken spells of days on which each alert was raised, with their worst severity.

    Shows which alerts come and go, and how long each spell lasted.
    """
    return hi.episodes(history_timelines(spark, tables_dir, start_date, end_date, policy))


def daily_alert_counts(spark: SparkSession, tables_dir: str, start_date=HISTORY_START, end_date=HISTORY_END, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day and alert type, alert counts by severity, zeros included."""
    history = history_alerts(spark, tables_dir, daily_runs(start_date, end_date), policy)
    first, last = to_utc_datetime(start_date).date(), to_utc_datetime(end_date).date()
    run_dates = F.sequence(F.lit(first), F.lit(last))
    return hi.daily_counts(history, run_dates)


DAILY_ALERT_HISTORY_SQL = f"""WITH {sq.daily_runs_cte()}, {sq.union_ctes(runs='runs')}
SELECT CAST(as_of AS DATE) AS run_date, {sq.ALERT_COLUMNS_SQL} FROM alerts"""

DAILY_ALERT_COUNTS_SQL = f"""WITH {sq.daily_runs_cte()}, {sq.union_ctes(runs='runs')},
types AS (SELECT * FROM (VALUES ('EXPIRY_ALERT'), ('SHORTFALL_PREDICTION')) t(alert_type))
SELECT CAST(r.as_of AS DATE) AS run_date, t.alert_type, count(a.alert_type) AS total,
       count(a.alert_type) FILTER (WHERE a.severity = 'CRITICAL') AS critical,
       count(a.alert_type) FILTER (WHERE a.severity = 'HIGH') AS high,
       count(a.alert_type) FILTER (WHERE a.severity = 'MEDIUM') AS medium
FROM runs r CROSS JOIN types t LEFT JOIN alerts a ON a.as_of = r.as_of AND a.alert_type = t.alert_type
GROUP BY r.as_of, t.alert_type"""

_IDENTITY = "alert_type, trial_alias, location, batch_lot, material_description, order_id"

ALERT_FIRST_SEEN_SQL = f"""WITH {sq.daily_runs_cte()}, {sq.union_ctes(runs='runs')}
SELECT {_IDENTITY}, min(CAST(as_of AS DATE)) AS first_run_date, max(CAST(as_of AS DATE)) AS last_run_date,
       count(DISTINCT CAST(as_of AS DATE)) AS days_alerted
FROM alerts GROUP BY {_IDENTITY}"""

NEW_AND_RESOLVED_ALERTS_SQL = f"""WITH runs AS (SELECT {sq.AS_OF} - INTERVAL 1 DAY AS as_of UNION ALL SELECT {sq.AS_OF}),
{sq.union_ctes(runs='runs')},
per AS (
    SELECT {_IDENTITY}, max(CASE WHEN as_of = {sq.AS_OF} THEN 1 ELSE 0 END) AS cur,
           max(CASE WHEN as_of < {sq.AS_OF} THEN 1 ELSE 0 END) AS prev, max({sq.SEVERITY_RANK}) AS r
    FROM alerts GROUP BY {_IDENTITY}
)
SELECT {_IDENTITY}, CASE WHEN cur = 1 THEN 'NEW' ELSE 'RESOLVED' END AS change, {sq.RANK_SEVERITY.format(r='r')} AS severity
FROM per WHERE cur + prev = 1"""

SEVERITY_ESCALATIONS_SQL = f"""WITH {sq.daily_runs_cte()}, {sq.union_ctes(runs='runs')},
daily AS (SELECT {_IDENTITY}, CAST(as_of AS DATE) AS run_date, max({sq.SEVERITY_RANK}) AS r FROM alerts GROUP BY ALL)
SELECT c.alert_type, c.trial_alias, c.location, c.batch_lot, c.material_description, c.order_id, c.run_date,
       {sq.RANK_SEVERITY.format(r='p.r')} AS from_severity, {sq.RANK_SEVERITY.format(r='c.r')} AS to_severity
FROM daily c JOIN daily p
  ON c.alert_type IS NOT DISTINCT FROM p.alert_type AND c.trial_alias IS NOT DISTINCT FROM p.trial_alias
 AND c.location IS NOT DISTINCT FROM p.location AND c.batch_lot IS NOT DISTINCT FROM p.batch_lot
 AND c.material_description IS NOT DISTINCT FROM p.material_description AND c.order_id IS NOT DISTINCT FROM p.order_id
 AND p.run_date = c.run_date - INTERVAL 1 DAY
WHERE c.r > p.r"""

ALERT_EPISODES_SQL = f"""WITH {sq.daily_runs_cte()}, {sq.union_ctes(runs='runs')},
daily AS (SELECT {_IDENTITY}, CAST(as_of AS DATE) AS run_date, max({sq.SEVERITY_RANK}) AS r FROM alerts GROUP BY ALL),
numbered AS (SELECT *, run_date - CAST(row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY run_date) AS INTEGER) AS spell FROM daily),
spells AS (
    SELECT {_IDENTITY}, min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(*) AS days, max(r) AS r
    FROM numbered GROUP BY {_IDENTITY}, spell
)
SELECT {_IDENTITY}, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY first_run_date) AS episode,
       first_run_date, last_run_date, days, {sq.RANK_SEVERITY.format(r='r')} AS worst_severity
FROM spells"""
