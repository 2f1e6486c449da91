"""Recommended-action text and alert details."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplysentry.policy import CRITICAL, HIGH

# Action texts of expiry alerts by severity; {lot} and {days} are filled per alert.
EXPIRY_ACTIONS = {
    "CRITICAL": "URGENT: Expedite shipment or reallocate batch {lot} immediately - expires in {days} days",
    "HIGH": "Plan shipment for batch {lot} within 2 weeks - expires in {days} days",
    "MEDIUM": "Monitor batch {lot} - expires in {days} days",
}

# Action texts of shortfall predictions by severity; {trial}, {location} and {weeks} are filled per alert.
SHORTFALL_ACTIONS = {
    "CRITICAL": "URGENT: Initiate emergency order for {trial} at {location} - stockout in {weeks} weeks",
    "HIGH": "Expedite regular order for {trial} at {location} - stockout in {weeks} weeks",
    "MEDIUM": "Plan replenishment for {trial} at {location} - stockout in {weeks} weeks",
}

_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def text_or_none(value: Column) -> Column:
    """Text of a value, with NULL written as ``None``."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def one_decimal(value: Column) -> Column:
    """A double rounded to one decimal from its exact binary value, halves to even (0.25 -> 0.2)."""
    return F.regexp_replace(F.format_number(value, 1), ",", "")


def fill(template: str, **values: Column) -> Column:
    """A ``{name}`` template with each placeholder replaced by a text column (plain concatenation)."""
    parts = re.split(r"\{(\w+)\}", template)
    cols = [F.lit(p) if i % 2 == 0 else values[p] for i, p in enumerate(parts) if not (i % 2 == 0 and p == "")]
    return F.concat(*cols)


def _by_severity(sev: Column, texts: dict[str, str], **values: Column) -> Column:
    return (
        F.when(sev == CRITICAL, fill(texts["CRITICAL"], **values))
        .when(sev == HIGH, fill(texts["HIGH"], **values))
        .otherwise(fill(texts["MEDIUM"], **values))
    )


def expiry_action(sev: Column, lot: Column, days: Column) -> Column:
    """Action text of an expiry alert; days as a plain integer."""
    return _by_severity(sev, EXPIRY_ACTIONS, lot=text_or_none(lot), days=days.cast("string"))


def shortfall_action(sev: Column, trial: Column, location: Column, weeks: Column) -> Column:
    """Action text of a shortfall prediction; weeks to one decimal."""
    return _by_severity(
        sev, SHORTFALL_ACTIONS, trial=text_or_none(trial), location=text_or_none(location), weeks=one_decimal(weeks)
    )


def details_json(*fields: Column) -> Column:
    """JSON object of the given named columns, writing NULL values as ``null``."""
    return F.to_json(F.struct(*fields), _JSON_KEEP_NULLS)


def expiry_details(order_id: Column, order_status: Column) -> Column:
    """Details of an expiry alert: the order that holds the lot."""
    return details_json(order_id.alias("order_id"), order_status.alias("order_status"))


def shortfall_details(total_patients: Column, visits_per_month: Column) -> Column:
    """Details of a shortfall prediction: the demand behind the rate."""
    return details_json(total_patients.alias("total_patients"), visits_per_month.alias("visits_per_month"))
