"""Quantity and rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact quantity type: 6 fractional digits so fractional packages are kept.
QUANTITY_TYPE = "decimal(28,6)"


def quantity(value: Column) -> Column:
    """A quantity as an exact decimal; NULL stays NULL, text that is not a number fails the job."""
    exact = value.try_cast(QUANTITY_TYPE)
    message = F.concat(F.lit("quantity is not a number: "), value.cast("string"))
    return F.when(value.isNotNull(), F.coalesce(exact, F.raise_error(message)).cast(QUANTITY_TYPE))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weekly_rate(visits_per_month: Column, packages_per_visit: float, weeks_per_month: float) -> Column:
    """Packages per week: visits per month times packages per visit, divided by weeks per month."""
    return visits_per_month * F.lit(float(packages_per_visit)) / F.lit(float(weeks_per_month))


def weeks_of_cover(stock: Column, rate: Column) -> Column:
    """Weeks until the stock is used up at the weekly rate."""
    return F.try_divide(stock.cast("double"), rate.cast("double"))


def with_default(value: Column, default: float) -> Column:
    """``value``, or ``default`` where it is NULL."""
    return F.coalesce(value, F.lit(default))
