"""How demand looked at the time of past runs, and when it moved to a new level."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from supplysentry.functions.dates import as_of_column, lookback_cutoff, month_key, parse_iso_date, parse_iso_date_strict, runs_column, utc_date
from supplysentry.functions.measures import safe_ratio, weekly_rate
from supplysentry.operators.quality import canonical_alias
from supplysentry.policy import DEFAULT_POLICY, Policy


def demand_known_at_run(visits: DataFrame, runs: list[dt.datetime], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per run and trial: visits entered by then, visits missed as they were entered later, and the weekly rate without and with them.

    Visits are first counted by trial, day and the first run that knew them.  What is then
    repeated for every run no longer grows with the number of visits.
    """
    all_runs = runs_column(runs)
    day = parse_iso_date_strict(F.col("visit_date"), "visit_date")
    unaware = F.size(F.filter(all_runs, lambda run: run < F.col("entered_at"))).alias("unaware")
    dated = visits.select("trial_alias", day.alias("day"), unaware).where(F.col("day") >= lookback_cutoff(F.lit(min(runs)), policy.lookback_months))
    counted = dated.groupBy("trial_alias", "day", "unaware").agg(F.count("*").alias("visits"))

    each = counted.select("*", F.posexplode(all_runs).alias("number", "as_of")).withColumn("run_date", utc_date(F.col("as_of")))
    known = F.col("number") >= F.col("unaware")
    each = each.where((F.col("day") >= lookback_cutoff(F.col("as_of"), policy.lookback_months)) & (known | (F.col("day") <= F.col("run_date"))))
    months = each.groupBy("run_date", "trial_alias", month_key(F.col("day")).alias("month"))
    months = months.agg(F.sum(F.when(known, F.col("visits")).otherwise(0)).alias("known"), F.sum(F.when(known, 0).otherwise(F.col("visits"))).alias("missed"))
    totals = months.groupBy("run_date", "trial_alias").agg(
        F.sum("known").alias("known_visits"), F.sum("missed").alias("missed_visits"), F.count_if(F.col("known") > 0).alias("known_months"), F.count("*").alias("all_months")
    )
    rate = lambda count, months: weekly_rate(safe_ratio(count, months), policy.packages_per_visit, policy.weeks_per_month)
    return totals.select(
        "run_date",
        "trial_alias",
        "known_visits",
        "missed_visits",
        rate(F.col("known_visits"), F.col("known_months")).alias("known_rate"),
        rate(F.col("known_visits") + F.col("missed_visits"), F.col("all_months")).alias("full_rate"),
    )


def best_cuts(values: list[int], share: Fraction = Fraction(1, 5)) -> list[int]:
    """Where to cut a series into periods, so that values differ least from their period's mean.

    A cut costs ``share`` of the squared differences from the overall mean.  Of equally good
    ways the one with fewer cuts is taken, then the one with the later last cut, and so on.
    Costs are exact fractions, so that such ties are found.
    """
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    spread = lambda start, end: squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)
    price = share * spread(0, len(values))
    best: list[tuple] = []  # for each end: cost, number of cuts, and the cuts from the last to the first, negated
    for end in range(1, len(values) + 1):
        options = [(spread(0, end), 0, ())]
        options += [(cost + spread(start, end) + price, count + 1, (-start, *cuts)) for start, (cost, count, cuts) in enumerate(best, 1)]
        best.append(min(options))
    return [-cut for cut in reversed(best[-1][2])]


def demand_change_points(visits: DataFrame, as_of, weeks: int = 52) -> DataFrame:
    """``trial_alias, change_date, visits_before, visits_after``: when a trial's weekly visits moved to a new level.

    Looks at the whole weeks that end with the day before ``as_of``'s; the two numbers are
    the mean weekly visits of the periods before and after the change.
    """
    start = F.date_sub(utc_date(as_of_column(as_of)), 7 * weeks)
    day = parse_iso_date(F.col("visit_date"))
    week = F.floor(F.date_diff(day, start) / 7).cast("int")
    dated = visits.where("trial_alias is not null").select(canonical_alias(F.col("trial_alias")).alias("trial_alias"), week.alias("week"))
    counts = dated.where(F.col("week").between(0, weeks - 1)).groupBy("trial_alias", "week").agg(F.count("*").alias("visits"))
    by_week = counts.groupBy("trial_alias").agg(F.map_from_entries(F.collect_list(F.struct("week", "visits"))).alias("by_week"))
    series = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0)))

    @pandas_udf("array<int>")
    def cuts(series: pd.Series) -> pd.Series:
        return series.map(lambda values: [0, *best_cuts([int(v) for v in values]), len(values)])

    periods = by_week.select("trial_alias", series.alias("series")).withColumn("ends", cuts("series"))
    mean = lambda i: F.aggregate(F.slice("series", F.col("ends")[i] + 1, F.col("ends")[i + 1] - F.col("ends")[i]), F.lit(0).cast("bigint"), lambda total, v: total + v) / (F.col("ends")[i + 1] - F.col("ends")[i])
    changes = periods.where("size(ends) > 2").select("*", F.explode(F.sequence(F.lit(1), F.size("ends") - 2)).alias("i"))
    return changes.select("trial_alias", F.date_add(start, F.col("ends")[F.col("i")] * 7).alias("change_date"), mean(F.col("i") - 1).alias("visits_before"), mean(F.col("i")).alias("visits_after"))
