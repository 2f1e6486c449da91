"""Plain SQL (DuckDB dialect) statements of what the jobs compute, for testing them.

Each job module defines ``*_SQL`` constants built from these fragments: a
direct, unoptimised statement over the tables registered as views under
their own names.  History statements join a calendar on purpose: they are
the brute-force version of the per-run expansion the jobs use.
"""

# Default run instant of the jobs, as a SQL literal.
AS_OF = "TIMESTAMP '2025-11-13 08:00:00'"


def iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"


def days_between(day: str, as_of: str) -> str:
    return f"CAST(floor((epoch(CAST({day} AS TIMESTAMP)) - epoch({as_of})) / 86400) AS INTEGER)"


def tier(value: str, critical: int, high: int) -> str:
    return f"CASE WHEN {value} < {critical} THEN 'CRITICAL' WHEN {value} < {high} THEN 'HIGH' ELSE 'MEDIUM' END"


OPEN_STATUS = "order_status IN ('Released', 'In Progress', 'Created')"


def expiry_ctes(as_of: str = AS_OF, runs: str | None = None) -> str:
    """CTEs ``dated_inventory``, ``expiring_pairs`` and ``expiry`` (alert columns plus order_id, order_status)."""
    run_join = f"CROSS JOIN {runs} r" if runs else ""
    run_cols = ", r.as_of" if runs else ""
    as_of_expr = "r.as_of" if runs else as_of
    return f"""
dated_inventory AS (
    SELECT *, {iso_date('expiration_date')} AS expiry_date FROM complete_warehouse_inventory
), expiring_pairs AS (
    SELECT a.material_component_batch AS batch_lot, a.trial_alias, a.material_description, a.order_id, a.order_status,
           i.warehouse_name AS location, i.expiry_date, i.actual_qty,
           {days_between('i.expiry_date', as_of_expr)} AS days_until_expiry {run_cols}
    FROM allocated_materials_to_orders a
    JOIN dated_inventory i ON a.material_component_batch = i.lot_number
    {run_join}
    WHERE a.{OPEN_STATUS} AND i.expiry_date IS NOT NULL
      AND {days_between('i.expiry_date', as_of_expr)} <= 90
), expiry AS (
    SELECT 'EXPIRY_ALERT' AS alert_type, {tier('days_until_expiry', 30, 60)} AS severity, trial_alias, location, batch_lot,
           material_description, expiry_date, days_until_expiry, CAST(coalesce(actual_qty, 0) AS DOUBLE) AS current_quantity,
           order_id, order_status,
           CASE {tier('days_until_expiry', 30, 60)}
               WHEN 'CRITICAL' THEN printf('URGENT: Expedite shipment or reallocate batch %s immediately - expires in %d days', batch_lot, days_until_expiry)
               WHEN 'HIGH' THEN printf('Plan shipment for batch %s within 2 weeks - expires in %d days', batch_lot, days_until_expiry)
               ELSE printf('Monitor batch %s - expires in %d days', batch_lot, days_until_expiry)
           END AS recommended_action {', as_of' if runs else ''}
    FROM expiring_pairs
)"""


def demand_ctes(as_of: str = AS_OF, runs: str | None = None) -> str:
    """CTEs ``dated_visits`` and ``demand`` (per trial: patients, visits, active months, rate)."""
    run_join = f"CROSS JOIN {runs} r" if runs else ""
    run_col = "r.as_of" if runs else as_of
    group = "trial_alias, r.as_of" if runs else "trial_alias"
    select_run = ", r.as_of" if runs else ""
    return f"""
dated_visits AS (
    SELECT *, CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS visit_day
    FROM patient_status_and_treatment_report WHERE visit_date IS NOT NULL
), demand_counts AS (
    SELECT trial_alias {select_run}, count(DISTINCT patient) AS total_patients, count(*) AS total_visits,
           count(DISTINCT strftime(visit_day, '%Y-%m')) AS active_months
    FROM dated_visits {run_join}
    WHERE visit_day >= CAST(CAST({run_col} AS DATE) - INTERVAL 3 MONTH AS DATE)
    GROUP BY {group}
), demand AS (
    SELECT *, CAST(total_visits AS DOUBLE) / active_months AS visits_per_month,
           CAST(total_visits AS DOUBLE) / active_months * 2.0 / 4.33 AS weekly_consumption_rate
    FROM demand_counts
)"""


def shortfall_ctes(as_of: str = AS_OF, runs: str | None = None) -> str:
    """CTEs of :func:`demand_ctes` plus ``stock``, ``covered`` and ``shortfall`` (alert columns)."""
    run_join = f"CROSS JOIN {runs} r" if runs else ""
    run_sel = ", r.as_of" if runs else ""
    run_on = "AND s.as_of = d.as_of" if runs else ""
    as_of_expr = "as_of" if runs else as_of
    run_out = ", as_of" if runs else ""
    return f"""{demand_ctes(as_of, runs)},
stock AS (
    SELECT trial_alias, warehouse_name AS location, description AS material,
           CAST(sum(CAST(actual_qty AS DECIMAL(28, 6))) AS DECIMAL(28, 6)) AS total_stock
    FROM complete_warehouse_inventory GROUP BY trial_alias, warehouse_name, description
), stock_runs AS (
    SELECT s.* {run_sel} FROM stock s {run_join} WHERE s.total_stock > 0
), covered AS (
    SELECT s.trial_alias, s.location, s.material, CAST(s.total_stock AS DOUBLE) AS total_stock,
           d.total_patients, d.visits_per_month, coalesce(d.weekly_consumption_rate, 10.0) AS weekly_consumption_rate,
           CAST(s.total_stock AS DOUBLE) / coalesce(d.weekly_consumption_rate, 10.0) AS weeks_until_stockout
           {', s.as_of' if runs else ''}
    FROM stock_runs s LEFT JOIN demand d ON s.trial_alias IS NOT DISTINCT FROM d.trial_alias {run_on}
), shortfall AS (
    SELECT 'SHORTFALL_PREDICTION' AS alert_type, {tier('weeks_until_stockout', 2, 4)} AS severity, trial_alias, location,
           material AS material_description, total_stock AS current_quantity, weekly_consumption_rate, weeks_until_stockout,
           CAST({as_of_expr} + to_microseconds(CAST(round(weeks_until_stockout * 604800000000) AS BIGINT)) AS DATE)
               AS projected_shortage_date,
           total_patients, visits_per_month,
           printf(CASE {tier('weeks_until_stockout', 2, 4)}
                      WHEN 'CRITICAL' THEN 'URGENT: Initiate emergency order for %s at %s - stockout in %s weeks'
                      WHEN 'HIGH' THEN 'Expedite regular order for %s at %s - stockout in %s weeks'
                      ELSE 'Plan replenishment for %s at %s - stockout in %s weeks' END,
                  coalesce(trial_alias, 'None'), coalesce(location, 'None'), printf('%.1f', weeks_until_stockout))
               AS recommended_action {run_out}
    FROM covered WHERE weeks_until_stockout < 8
)"""


def union_ctes(as_of: str = AS_OF, runs: str | None = None) -> str:
    """All CTEs above plus ``alerts``: the findings layout with ``order_id`` (and ``as_of`` for runs)."""
    run_col = ", as_of" if runs else ""
    return f"""{expiry_ctes(as_of, runs)}, {shortfall_ctes(as_of, runs)},
alerts AS (
    SELECT alert_type, severity, trial_alias, location, batch_lot, material_description, expiry_date, days_until_expiry,
           current_quantity, CAST(NULL AS DATE) AS projected_shortage_date, CAST(NULL AS DOUBLE) AS weekly_consumption_rate,
           CAST(NULL AS DOUBLE) AS weeks_until_stockout,
           CAST(json_object('order_id', order_id, 'order_status', order_status) AS VARCHAR) AS details,
           recommended_action, order_id {run_col}
    FROM expiry
    UNION ALL
    SELECT alert_type, severity, trial_alias, location, CAST(NULL AS VARCHAR), material_description, CAST(NULL AS DATE),
           CAST(NULL AS INTEGER), current_quantity, projected_shortage_date, weekly_consumption_rate, weeks_until_stockout,
           CAST(json_object('total_patients', total_patients, 'visits_per_month', visits_per_month) AS VARCHAR),
           recommended_action, CAST(NULL AS VARCHAR) {run_col}
    FROM shortfall
)"""


def daily_runs_cte(start: str = "2025-11-01", end: str = "2025-11-30") -> str:
    """CTE ``runs``: one row per day at 08:00."""
    return f"""runs AS (
    SELECT CAST(d AS TIMESTAMP) + INTERVAL 8 HOUR AS as_of
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)
)"""


ALERT_COLUMNS_SQL = """alert_type, severity, trial_alias, location, batch_lot, material_description, expiry_date,
    days_until_expiry, current_quantity, projected_shortage_date, weekly_consumption_rate, weeks_until_stockout, details,
    recommended_action"""

SEVERITY_RANK = "CASE severity WHEN 'CRITICAL' THEN 3 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 END"
RANK_SEVERITY = "CASE {r} WHEN 3 THEN 'CRITICAL' WHEN 2 THEN 'HIGH' WHEN 1 THEN 'MEDIUM' END"
