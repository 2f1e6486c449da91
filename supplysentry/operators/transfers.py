"""Plan transfers between warehouses, so that stock about to expire fills shortages."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.operators.planning import surplus_and_needs
from supplysentry.policy import CRITICAL, DEFAULT_POLICY, Policy

# Smaller amounts are rounding.
LEAST_PACKAGES = 1e-9

PLAN_DDL = (
    "trial_alias string, material string, surplus double, need double, moved double, moved_critical double, "
    "transfers array<struct<from_location: string, to_location: string, packages: double>>"
)


def plan_transfers(surplus: dict[str, float], needs: dict[str, float], critical: set[str]) -> dict[tuple[str, str], float]:
    """Packages from one location to another: as many as any plan can move, and of those as many as possible to ``critical`` ones.

    Needs are served one after the other, critical ones first.  In the end only one
    location can have both stock and a need left, since no stock stays where it is.  Then
    transfers between two others are led past it: it sends what they sent, and gets that
    itself.  When no such transfer is left, every package already comes from or goes to it,
    and more can't be moved.
    """
    left, plan = dict(surplus), defaultdict(float)
    for urgent in (True, False):
        open_needs = {place: need for place, need in needs.items() if (place in critical) == urgent}
        for to in sorted(open_needs):
            for source in sorted(left):
                if source != to and open_needs[to] > 0:
                    packages = min(left[source], open_needs[to])
                    plan[source, to] += packages
                    left[source] -= packages
                    open_needs[to] -= packages
            left = {source: packages for source, packages in left.items() if packages > LEAST_PACKAGES}
        for place in sorted(left.keys() & open_needs.keys()):
            for source, to in sorted(plan):
                packages = min(plan[source, to], left[place], open_needs[place])
                if packages > LEAST_PACKAGES and place not in (source, to):
                    plan[source, to] -= packages
                    plan[source, place] += packages
                    plan[place, to] += packages
                    left[place] -= packages
                    open_needs[place] -= packages
    return {pair: packages for pair, packages in plan.items() if packages > LEAST_PACKAGES}


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    surplus = rows.dropna(subset="surplus").set_index("location")["surplus"].to_dict()
    needs = rows.dropna(subset="need").set_index("location")["need"].to_dict()
    if not surplus or not needs:
        return pd.DataFrame(columns=["trial_alias", "material", "surplus", "need", "moved", "moved_critical", "transfers"])
    critical = set(rows.loc[rows["severity"] == CRITICAL, "location"])
    plan = plan_transfers(surplus, needs, critical)
    transfers = [{"from_location": source, "to_location": to, "packages": packages} for (source, to), packages in sorted(plan.items())]
    moved = sum(plan.values()), sum(packages for (_, to), packages in plan.items() if to in critical)
    first = rows.iloc[0]
    return pd.DataFrame([[first["trial_alias"], first["material"], sum(surplus.values()), sum(needs.values()), *map(float, moved), transfers]], columns=["trial_alias", "material", "surplus", "need", "moved", "moved_critical", "transfers"])


def stock_transfer_plan(visits: DataFrame, inventory: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One plan per trial and material that has both a surplus and a need somewhere.

    A group handed to one task holds one row per warehouse and side, so its size is
    bounded by the number of warehouses.
    """
    surplus, needs = surplus_and_needs(visits, inventory, as_of, policy)
    offered = surplus.select("trial_alias", "material", F.col("from_location").alias("location"), "surplus")
    wanted = needs.select("trial_alias", "material", F.col("to_location").alias("location"), "need", "severity")
    known = offered.unionByName(wanted, allowMissingColumns=True).where("trial_alias is not null and material is not null and location is not null")
    return known.groupBy("trial_alias", "material").applyInPandas(_plan, PLAN_DDL)
