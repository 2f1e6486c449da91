import datetime as dt

import pytest
from builders import frames, inventory, visit

from supplysentry.operators import shortfall as sf

AS_OF = "2025-11-13T08:00:00"


def predictions(spark, inventories, visits=()):
    _, i, v = frames(spark, inventories=inventories, visits=visits)
    return {(r.trial_alias, r.location, r.material_description): r for r in sf.shortfall_predictions(v, i, AS_OF).collect()}


def test_lookback_window_bounds(spark):
    _, _, v = frames(spark, visits=[visit("CT-1", "P1", d) for d in ("2025-08-12", "2025-08-13", "2026-01-01", None)])
    kept = sorted(r.visit_date for r in sf.recent_visits(v, AS_OF).collect())
    assert kept == ["2025-08-13", "2026-01-01"]


def test_lookback_clamps_to_month_end(spark):
    _, _, v = frames(spark, visits=[visit("CT-1", "P1", d) for d in ("2025-02-27", "2025-02-28")])
    kept = [r.visit_date for r in sf.recent_visits(v, "2025-05-31T08:00:00").collect()]
    assert kept == ["2025-02-28"]


def test_rate_from_eight_visits_over_four_months(spark):
    days = ["2025-08-20", "2025-08-21", "2025-09-02", "2025-09-03", "2025-10-10", "2025-10-11", "2025-11-01", "2025-11-02"]
    visits = [visit("CT-1", f"P{k % 3}", d) for k, d in enumerate(days)]
    rows = predictions(spark, [inventory("L", "2027-01-01", qty=3.0)], visits)
    r = rows[("CT-1", "Depot A", "Capsule")]
    assert r.visits_per_month == 2.0 and r.total_patients == 3
    assert r.weekly_consumption_rate == pytest.approx(0.9237875, rel=1e-6)
    assert r.weeks_until_stockout == pytest.approx(3.2475, rel=1e-4)
    assert r.severity == "HIGH"
    assert r.recommended_action == "Expedite regular order for CT-1 at Depot A - stockout in 3.2 weeks"


def test_default_rate_tiers_without_visits(spark):
    inv = [inventory("L", "2027-01-01", qty=q, warehouse=f"W{q:g}") for q in (19.0, 20.0, 40.0, 80.0)]
    rows = predictions(spark, inv)
    got = {k[1]: (r.severity, r.total_patients, r.visits_per_month, r.weekly_consumption_rate) for k, r in rows.items()}
    assert got == {"W19": ("CRITICAL", None, None, 10.0), "W20": ("HIGH", None, None, 10.0), "W40": ("MEDIUM", None, None, 10.0)}


def test_projected_date_and_one_decimal_text(spark):
    rows = predictions(spark, [inventory("L", "x", qty=q, warehouse=f"W{q:g}") for q in (1.0, 2.5, 3.5)])
    assert rows[("CT-1", "W1", "Capsule")].projected_shortage_date == dt.date(2025, 11, 14)
    assert rows[("CT-1", "W1", "Capsule")].weeks_until_stockout == pytest.approx(0.1)
    assert rows[("CT-1", "W2.5", "Capsule")].recommended_action.endswith("stockout in 0.2 weeks")
    assert rows[("CT-1", "W3.5", "Capsule")].recommended_action.endswith("stockout in 0.3 weeks")


def test_zero_negative_and_null_stock_never_alert(spark):
    inv = [
        inventory("L", "x", qty=0.0, warehouse="Zero"),
        inventory("L", "x", qty=-5.0, warehouse="Neg"),
        inventory("L", "x", qty=None, warehouse="Null"),
    ]
    assert predictions(spark, inv) == {}


def test_fractions_are_summed_exactly(spark):
    _, i, _ = frames(spark, inventories=[inventory("L", "x", qty=1.5), inventory("L", "x", qty=1.25, lpn="L2")])
    assert float(sf.stock_on_hand(i).collect()[0].total_stock) == 2.75


def test_every_warehouse_carries_the_whole_trial_rate(spark):
    visits = [visit("CT-1", f"P{k}", "2025-10-01") for k in range(20)]
    rows = predictions(spark, [inventory("L", "x", qty=10.0, warehouse="A"), inventory("L", "x", qty=10.0, warehouse="B")], visits)
    rates = {k[1]: r.weekly_consumption_rate for k, r in rows.items()}
    assert rates["A"] == rates["B"] == pytest.approx(20 * 2 / 4.33)


def test_null_trial_matches_null_trial(spark):
    visits = [visit(None, f"P{k}", "2025-10-01") for k in range(30)]
    rows = predictions(spark, [inventory("L", "x", qty=10.0, trial=None, warehouse=None)], visits)
    r = rows[(None, None, "Capsule")]
    assert r.total_patients == 30
    assert "for None at None" in r.recommended_action


def test_trial_spelling_is_exact(spark):
    visits = [visit("ct-1", f"P{k}", "2025-10-01") for k in range(30)]
    rows = predictions(spark, [inventory("L", "x", qty=15.0)], visits)
    assert rows[("CT-1", "Depot A", "Capsule")].weekly_consumption_rate == 10.0


def test_bad_visit_date_fails_the_job_even_outside_the_window(spark):
    visits = [visit("CT-1", "P1", "2020-01-01"), visit("CT-1", "P2", "2025-13-40")]
    _, i, v = frames(spark, inventories=[inventory("L", "x")], visits=visits)
    with pytest.raises(Exception, match="visit_date"):
        sf.shortfall_predictions(v, i, AS_OF).collect()


def test_quantity_text_that_is_not_a_number_fails(spark):
    df = spark.createDataFrame([("CT-1", "W", "M", "abc")], "trial_alias string, warehouse_name string, description string, actual_qty string")
    with pytest.raises(Exception, match="quantity"):
        sf.stock_on_hand(df).collect()
    ok = spark.createDataFrame([("CT-1", "W", "M", "1.125")], "trial_alias string, warehouse_name string, description string, actual_qty string")
    assert float(sf.stock_on_hand(ok).collect()[0].total_stock) == 1.125
