"""Shortfall-prediction jobs and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import add_weeks_date, as_of_column
from supplysentry.functions.measures import with_default
from supplysentry.operators import expiry as ex
from supplysentry.operators.enrollment import enrollment_shortfall, projected_demand
from supplysentry.operators import shortfall as sf
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans import sql_fragments as sq
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.sources.tables import ALLOCATIONS, ENROLLMENT, INVENTORY, VISITS, read_table

_GROUP = ["trial_alias", "location", "material"]


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, VISITS, tables_dir)


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, INVENTORY, tables_dir)


def visit_lookback_filter(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visits inside the look-back window, all columns unchanged."""
    return sf.recent_visits(_visits(spark, tables_dir), as_of, policy)


def visit_month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit date, the day it denotes and its month key (strict parse)."""
    months = sf.with_visit_month(_visits(spark, tables_dir))
    return months.select("visit_date", "visit_day", "month_key")


def visit_consumption(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-trial patients, visits and visits per active month in the window."""
    return sf.visit_consumption(_visits(spark, tables_dir), as_of, policy).select(
        "trial_alias", "total_patients", "total_visits", "active_months", "visits_per_month"
    )


def visits_per_month_ratio(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visits per active month of every trial, NULL when it has no visit in the window."""
    return sf.visits_per_month_ratio(_visits(spark, tables_dir), as_of, policy)


def weekly_consumption_rate(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Packages per month and per week of every trial with recent visits."""
    return sf.trial_demand(_visits(spark, tables_dir), as_of, policy).select(
        "trial_alias", "visits_per_month", "packages_per_month", "weekly_consumption_rate"
    )


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stock per trial, warehouse and material."""
    return sf.stock_on_hand(_inventory(spark, tables_dir))


def positive_stock_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock groups with a total above zero."""
    return sf.in_stock(sf.stock_on_hand(_inventory(spark, tables_dir)))


def stock_demand_left_join(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """In-stock groups with their trial's demand, NULL where the trial has none."""
    demand = sf.trial_demand(_visits(spark, tables_dir), as_of, policy)
    stock = sf.in_stock(sf.stock_on_hand(_inventory(spark, tables_dir)))
    return sf.stock_with_demand(stock, demand)


def _covered(spark: SparkSession, tables_dir: str, as_of, policy: Policy) -> DataFrame:
    return sf.weeks_until_stockout(_visits(spark, tables_dir), _inventory(spark, tables_dir), as_of, policy)


def weeks_until_stockout(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weeks of cover of every in-stock group."""
    return _covered(spark, tables_dir, as_of, policy).select(
        *_GROUP, "total_stock", "weekly_consumption_rate", "weeks_until_stockout"
    )


def stockout_horizon_filter(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """In-stock groups that run out within the horizon."""
    return sf.running_out(_covered(spark, tables_dir, as_of, policy), policy).select(
        *_GROUP, "total_stock", "weekly_consumption_rate", "weeks_until_stockout"
    )


def shortfall_severity(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Running-out groups graded by weeks of cover."""
    short = sf.running_out(_covered(spark, tables_dir, as_of, policy), policy)
    return short.select(*_GROUP, "weeks_until_stockout", sf.shortfall_severity(F.col("weeks_until_stockout"), policy).alias("severity"))


def projected_shortage_date(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The date each running-out group is expected to run out."""
    short = sf.running_out(_covered(spark, tables_dir, as_of, policy), policy)
    return short.select(
        *_GROUP,
        "weeks_until_stockout",
        add_weeks_date(as_of_column(as_of), F.col("weeks_until_stockout")).alias("projected_shortage_date"),
    )


def shortfall_recommendation(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Action text of each running-out group."""
    as_of = as_of_column(as_of)
    short = sf.running_out(_covered(spark, tables_dir, as_of, policy), policy)
    scored = sf.score_shortfall(short, as_of, policy)
    return scored.select(
        "trial_alias", "location", F.col("material_description").alias("material"), "severity", "recommended_action"
    )


def shortfall_predictions(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock-outs predicted within the horizon, graded with an action."""
    return sf.shortfall_predictions(_visits(spark, tables_dir), _inventory(spark, tables_dir), as_of, policy)


def null_defaults(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The two defaults the detectors apply: 0 for a missing lot quantity, the default rate for a trial without visits."""
    allocations = read_table(spark, ALLOCATIONS, tables_dir)
    inventory = _inventory(spark, tables_dir)
    pairs = ex.allocated_lots(ex.open_orders(allocations, policy), inventory)
    quantities = pairs.select(
        F.lit("quantity").alias("kind"),
        "trial_alias",
        "location",
        with_default(F.col("quantity").cast("double"), 0.0).alias("value"),
    )
    demand = sf.trial_demand(_visits(spark, tables_dir), as_of, policy)
    groups = sf.stock_with_demand(sf.stock_on_hand(inventory), demand)
    rates = groups.select(
        F.lit("rate").alias("kind"),
        "trial_alias",
        "location",
        with_default(F.col("weekly_consumption_rate"), float(policy.default_weekly_rate)).alias("value"),
    )
    return quantities.unionByName(rates)


_VISITS = "patient_status_and_treatment_report"
_INV = "complete_warehouse_inventory"
_CUTOFF = f"CAST(CAST({sq.AS_OF} AS DATE) - INTERVAL 3 MONTH AS DATE)"

VISIT_LOOKBACK_FILTER_SQL = f"SELECT * FROM {_VISITS} WHERE CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) >= {_CUTOFF}"

VISIT_MONTH_KEY_SQL = f"""
SELECT visit_date, CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS visit_day,
       strftime(CAST(strptime(visit_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month_key
FROM {_VISITS}"""

VISIT_CONSUMPTION_SQL = f"""WITH {sq.demand_ctes()}
SELECT trial_alias, total_patients, total_visits, active_months, visits_per_month FROM demand"""

VISITS_PER_MONTH_RATIO_SQL = f"""
WITH v AS (SELECT trial_alias, CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS d FROM {_VISITS})
SELECT trial_alias, count(*) FILTER (WHERE d >= {_CUTOFF}) AS total_visits,
       count(DISTINCT strftime(d, '%Y-%m')) FILTER (WHERE d >= {_CUTOFF}) AS active_months,
       CASE WHEN count(DISTINCT strftime(d, '%Y-%m')) FILTER (WHERE d >= {_CUTOFF}) > 0
            THEN CAST(count(*) FILTER (WHERE d >= {_CUTOFF}) AS DOUBLE)
                 / count(DISTINCT strftime(d, '%Y-%m')) FILTER (WHERE d >= {_CUTOFF}) END AS visits_per_month
FROM v GROUP BY trial_alias"""

WEEKLY_CONSUMPTION_RATE_SQL = f"""WITH {sq.demand_ctes()}
SELECT trial_alias, visits_per_month, visits_per_month * 2.0 AS packages_per_month, weekly_consumption_rate FROM demand"""

STOCK_ON_HAND_SQL = f"""
SELECT trial_alias, warehouse_name AS location, description AS material,
       CAST(sum(CAST(actual_qty AS DECIMAL(28, 6))) AS DECIMAL(28, 6)) AS total_stock
FROM {_INV} GROUP BY trial_alias, warehouse_name, description"""

POSITIVE_STOCK_FILTER_SQL = f"SELECT * FROM ({STOCK_ON_HAND_SQL}) WHERE total_stock > 0"

STOCK_DEMAND_LEFT_JOIN_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT s.trial_alias, s.location, s.material, CAST(s.total_stock AS DOUBLE) AS total_stock, d.total_patients,
       d.visits_per_month, d.weekly_consumption_rate
FROM stock_runs s LEFT JOIN demand d ON s.trial_alias IS NOT DISTINCT FROM d.trial_alias"""

WEEKS_UNTIL_STOCKOUT_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT trial_alias, location, material, total_stock, weekly_consumption_rate, weeks_until_stockout FROM covered"""

STOCKOUT_HORIZON_FILTER_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT trial_alias, location, material, total_stock, weekly_consumption_rate, weeks_until_stockout
FROM covered WHERE weeks_until_stockout < 8"""

SHORTFALL_SEVERITY_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT trial_alias, location, material_description AS material, weeks_until_stockout, severity FROM shortfall"""

PROJECTED_SHORTAGE_DATE_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT trial_alias, location, material_description AS material, weeks_until_stockout, projected_shortage_date FROM shortfall"""

SHORTFALL_RECOMMENDATION_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT trial_alias, location, material_description AS material, severity, recommended_action FROM shortfall"""

SHORTFALL_PREDICTIONS_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT alert_type, severity, trial_alias, location, material_description, current_quantity, weekly_consumption_rate,
       weeks_until_stockout, projected_shortage_date, total_patients, visits_per_month, recommended_action
FROM shortfall"""

NULL_DEFAULTS_SQL = f"""WITH {sq.shortfall_ctes()}
SELECT 'quantity' AS kind, a.trial_alias, i.warehouse_name AS location, CAST(coalesce(i.actual_qty, 0) AS DOUBLE) AS value
FROM allocated_materials_to_orders a JOIN {_INV} i ON a.material_component_batch = i.lot_number
WHERE a.{sq.OPEN_STATUS}
UNION ALL
SELECT 'rate', s.trial_alias, s.location, coalesce(d.weekly_consumption_rate, 10.0)
FROM stock s LEFT JOIN demand d ON s.trial_alias IS NOT DISTINCT FROM d.trial_alias"""


def enrollment_based_demand(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Projected demand of every enrolled trial, from recent enrollment rates instead of visits."""
    return projected_demand(read_table(spark, ENROLLMENT, tables_dir), as_of, policy)


def enrollment_based_stockouts(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock-outs within the horizon with demand from recent enrollment rates instead of visits."""
    return enrollment_shortfall(read_table(spark, ENROLLMENT, tables_dir), _inventory(spark, tables_dir), as_of, policy)
