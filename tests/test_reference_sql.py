"""Each job against its plain SQL statement, on the smallest tables and on the odd tables."""

import pytest
from compare import diff, duckdb_over
from conftest import data_dir

from supplysentry.plans import expiry, history, planning, quality, report, rollups, shortfall, streaming, visits

PAIRS = [
    (expiry.expiry_alerts, expiry.EXPIRY_ALERTS_SQL),
    (expiry.open_order_filter, expiry.OPEN_ORDER_FILTER_SQL),
    (expiry.allocation_inventory_join, expiry.ALLOCATION_INVENTORY_JOIN_SQL),
    (expiry.project_rename, expiry.PROJECT_RENAME_SQL),
    (expiry.expiry_date_parse, expiry.EXPIRY_DATE_PARSE_SQL),
    (expiry.days_until_expiry, expiry.DAYS_UNTIL_EXPIRY_SQL),
    (expiry.expiry_horizon_filter, expiry.EXPIRY_HORIZON_FILTER_SQL),
    (expiry.expiry_severity, expiry.EXPIRY_SEVERITY_SQL),
    (expiry.expiry_recommendation, expiry.EXPIRY_RECOMMENDATION_SQL),
    (expiry.quantity_cast, expiry.QUANTITY_CAST_SQL),
    (expiry.shipping_lead_time_check, expiry.SHIPPING_LEAD_TIME_CHECK_SQL),
    (shortfall.shortfall_predictions, shortfall.SHORTFALL_PREDICTIONS_SQL),
    (shortfall.visit_lookback_filter, shortfall.VISIT_LOOKBACK_FILTER_SQL),
    (shortfall.visit_month_key, shortfall.VISIT_MONTH_KEY_SQL),
    (shortfall.visit_consumption, shortfall.VISIT_CONSUMPTION_SQL),
    (shortfall.visits_per_month_ratio, shortfall.VISITS_PER_MONTH_RATIO_SQL),
    (shortfall.weekly_consumption_rate, shortfall.WEEKLY_CONSUMPTION_RATE_SQL),
    (shortfall.stock_on_hand, shortfall.STOCK_ON_HAND_SQL),
    (shortfall.positive_stock_filter, shortfall.POSITIVE_STOCK_FILTER_SQL),
    (shortfall.stock_demand_left_join, shortfall.STOCK_DEMAND_LEFT_JOIN_SQL),
    (shortfall.weeks_until_stockout, shortfall.WEEKS_UNTIL_STOCKOUT_SQL),
    (shortfall.stockout_horizon_filter, shortfall.STOCKOUT_HORIZON_FILTER_SQL),
    (shortfall.shortfall_severity, shortfall.SHORTFALL_SEVERITY_SQL),
    (shortfall.projected_shortage_date, shortfall.PROJECTED_SHORTAGE_DATE_SQL),
    (shortfall.shortfall_recommendation, shortfall.SHORTFALL_RECOMMENDATION_SQL),
    (shortfall.null_defaults, shortfall.NULL_DEFAULTS_SQL),
    (report.alerts_union, report.ALERTS_UNION_SQL),
    (report.details_json, report.DETAILS_JSON_SQL),
    (report.alert_summary, report.ALERT_SUMMARY_SQL),
    (report.run_id_iso_dates, report.RUN_ID_ISO_DATES_SQL),
    (rollups.orders_at_risk, rollups.ORDERS_AT_RISK_SQL),
    (rollups.trial_risk_rollup, rollups.TRIAL_RISK_ROLLUP_SQL),
    (rollups.location_risk_rollup, rollups.LOCATION_RISK_ROLLUP_SQL),
    (rollups.expiry_exposure_by_trial, rollups.EXPIRY_EXPOSURE_BY_TRIAL_SQL),
    (rollups.stock_by_expiry_bucket, rollups.STOCK_BY_EXPIRY_BUCKET_SQL),
    (quality.allocations_without_inventory, quality.ALLOCATIONS_WITHOUT_INVENTORY_SQL),
    (quality.expiry_date_quarantine, quality.EXPIRY_DATE_QUARANTINE_SQL),
    (quality.visit_date_validation, quality.VISIT_DATE_VALIDATION_SQL),
    (quality.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.trial_alias_variants, quality.TRIAL_ALIAS_VARIANTS_SQL),
    (quality.late_entry_visits, quality.LATE_ENTRY_VISITS_SQL),
    (visits.monthly_visit_counts, visits.MONTHLY_VISIT_COUNTS_SQL),
    (visits.enrollment_months_unpack, visits.ENROLLMENT_MONTHS_UNPACK_SQL),
    (visits.visit_rate_trend_forecast, visits.VISIT_RATE_TREND_FORECAST_SQL),
    (visits.demand_known_at_run, visits.DEMAND_KNOWN_AT_RUN_SQL),
    (planning.lot_recall_trace, planning.LOT_RECALL_TRACE_SQL),
    (planning.site_supply_ledger, planning.SITE_SUPPLY_LEDGER_SQL),
    (streaming.streaming_silent_sites, streaming.STREAMING_SILENT_SITES_SQL),
    (history.daily_alert_history, history.DAILY_ALERT_HISTORY_SQL),
    (history.daily_alert_counts, history.DAILY_ALERT_COUNTS_SQL),
    (history.alert_first_seen, history.ALERT_FIRST_SEEN_SQL),
    (history.new_and_resolved_alerts, history.NEW_AND_RESOLVED_ALERTS_SQL),
    (history.severity_escalations, history.SEVERITY_ESCALATIONS_SQL),
    (history.alert_episodes, history.ALERT_EPISODES_SQL),
]

_CONNECTIONS = {}


def connection(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duckdb_over(data_dir(scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, scale, job, sql):
    got = job(spark, data_dir(scale)).collect()
    expected = connection(scale).execute(sql).fetchall()
    assert diff(got, expected) is None
