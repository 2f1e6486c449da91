"""Severity tiers and their order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplysentry.policy import CRITICAL, HIGH, MEDIUM


def severity(value: Column, critical_below: float, high_below: float) -> Column:
    """CRITICAL below the first bound, HIGH below the second, else MEDIUM.

    A value equal to a bound takes the milder tier.
    """
    return (
        F.when(value < F.lit(critical_below), F.lit(CRITICAL))
        .when(value < F.lit(high_below), F.lit(HIGH))
        .otherwise(F.lit(MEDIUM))
    )


def severity_rank(sev: Column) -> Column:
    """Urgency as a number: MEDIUM 1, HIGH 2, CRITICAL 3."""
    return F.when(sev == CRITICAL, 3).when(sev == HIGH, 2).when(sev == MEDIUM, 1)


def rank_severity(rank: Column) -> Column:
    """Inverse of :func:`severity_rank`."""
    return F.when(rank == 3, F.lit(CRITICAL)).when(rank == 2, F.lit(HIGH)).when(rank == 1, F.lit(MEDIUM))
