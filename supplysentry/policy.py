"""Thresholds and constants of the monitoring rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Every tunable constant of the two detectors.

    The defaults are the rules the supply team runs today.
    """

    # Order statuses that still hold stock; matched exactly (case and spaces matter).
    open_statuses: tuple[str, ...] = ("Released", "In Progress", "Created")
    # Expiry: alert at or below this many days, with tiers below 30 and 60 days.
    expiry_horizon_days: int = 90
    expiry_critical_days: int = 30
    expiry_high_days: int = 60
    # Demand: visits on or after as_of's date minus this many calendar months.
    lookback_months: int = 3
    # Packages handed out per visit, and weeks per month used to get a weekly rate.
    packages_per_visit: float = 2.0
    weeks_per_month: float = 4.33
    # Weekly rate assumed for a trial without recent visits.
    default_weekly_rate: float = 10.0
    # Shortfall: alert below this many weeks of cover, with tiers below 2 and 4 weeks.
    stockout_horizon_weeks: float = 8.0
    stockout_critical_weeks: float = 2.0
    stockout_high_weeks: float = 4.0


DEFAULT_POLICY = Policy()

EXPIRY_ALERT = "EXPIRY_ALERT"
SHORTFALL_PREDICTION = "SHORTFALL_PREDICTION"
ALERT_TYPES = (EXPIRY_ALERT, SHORTFALL_PREDICTION)

CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
# Severities from most to least urgent.
SEVERITIES = (CRITICAL, HIGH, MEDIUM)
