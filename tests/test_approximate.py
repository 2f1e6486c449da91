"""Approximate queries against exact brute-force answers, within their stated error bounds."""

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from supplysentry.operators import shortfall as sf
from supplysentry.plans import rollups, visits
from supplysentry.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, scale):
    got = {r.trial_alias: (r.visits, r.approx_patients) for r in visits.approx_distinct_patients(spark, data_dir(scale)).collect()}
    table = read_table(spark, "patient_status_and_treatment_report", data_dir(scale))
    exact = {r.trial_alias: (r.v, r.p) for r in table.groupBy("trial_alias").agg(F.count(F.lit(1)).alias("v"), F.count_distinct("patient").alias("p")).collect()}
    assert got.keys() == exact.keys()
    for trial, (n, p) in exact.items():
        assert got[trial][0] == n
        assert (got[trial][1] == 0) if p == 0 else abs(got[trial][1] - p) <= 0.05 * p


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cover_percentiles_within_rank_tolerance(spark, scale):
    got = {r.trial_alias: r for r in rollups.approx_weeks_cover_percentiles(spark, data_dir(scale)).collect()}
    covered = sf.weeks_until_stockout(
        read_table(spark, "patient_status_and_treatment_report", data_dir(scale)),
        read_table(spark, "complete_warehouse_inventory", data_dir(scale)),
        "2025-11-13T08:00:00",
    )
    values = {}
    for r in covered.select("trial_alias", "weeks_until_stockout").collect():
        values.setdefault(r.trial_alias, []).append(r.weeks_until_stockout)
    assert got.keys() == values.keys()
    for trial, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[trial].groups == n
        slack = max(1, math.ceil(0.01 * n))
        for p, reported in ((0.1, got[trial].p10), (0.5, got[trial].p50), (0.9, got[trial].p90)):
            rank = max(1, math.ceil(p * n))
            allowed = vs[max(0, rank - 1 - slack) : rank + slack]
            assert reported in allowed
