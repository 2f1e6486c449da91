import pytest
from builders import allocation, frames, inventory
from pyspark.sql import functions as F

from supplysentry.operators import expiry as ex

AS_OF = "2025-11-13T08:00:00"


def alerts_for(spark, allocations, inventories):
    a, i, _ = frames(spark, allocations, inventories)
    return ex.expiry_alerts(a, i, AS_OF).collect()


@pytest.mark.parametrize(
    "expiry,days,severity",
    [
        ("2025-11-13", -1, "CRITICAL"),
        ("2025-12-13", 29, "CRITICAL"),
        ("2025-12-14", 30, "HIGH"),
        ("2026-01-12", 59, "HIGH"),
        ("2026-01-13", 60, "MEDIUM"),
        ("2026-02-12", 90, "MEDIUM"),
        ("2024-01-01", -683, "CRITICAL"),
    ],
)
def test_days_and_tiers(spark, expiry, days, severity):
    rows = alerts_for(spark, [allocation("LOT-1")], [inventory("LOT-1", expiry)])
    assert [(r.days_until_expiry, r.severity) for r in rows] == [(days, severity)]


def test_day_91_and_unreadable_dates_do_not_alert(spark):
    inv = [inventory("LOT-1", d) for d in ("2026-02-13", None, "unknown", "", "TBD", "13/11/2025", "2026-02-30", " 2025-11-20")]
    assert alerts_for(spark, [allocation("LOT-1")], inv) == []


def test_only_exact_open_statuses(spark):
    allocs = [allocation("LOT-1", status=s, order=f"DO-{k}") for k, s in enumerate(["Closed", "released", None, "In Progress ", "Completed"])]
    allocs.append(allocation("LOT-1", status="Created", order="DO-ok"))
    rows = alerts_for(spark, allocs, [inventory("LOT-1", "2025-12-01")])
    assert [r.order_id for r in rows] == ["DO-ok"]


def test_many_to_many_pairs_and_repeats(spark):
    allocs = [allocation("LOT-1", order="DO-1"), allocation("LOT-1", order="DO-2")]
    inv = [inventory("LOT-1", "2025-12-01", lpn=f"LPN{k}") for k in range(3)]
    assert len(alerts_for(spark, allocs, inv)) == 6
    # exact repeated rows multiply as well
    assert len(alerts_for(spark, allocs + allocs[:1], inv)) == 9


def test_null_quantity_reported_as_zero_and_text_is_exact(spark):
    rows = alerts_for(spark, [allocation("LOT-1")], [inventory("LOT-1", "2025-11-13", qty=None)])
    assert rows[0].current_quantity == 0.0
    assert rows[0].recommended_action == "URGENT: Expedite shipment or reallocate batch LOT-1 immediately - expires in -1 days"
    high = alerts_for(spark, [allocation("LOT-2")], [inventory("LOT-2", "2025-12-20")])[0]
    assert high.recommended_action == "Plan shipment for batch LOT-2 within 2 weeks - expires in 36 days"
    medium = alerts_for(spark, [allocation("LOT-3")], [inventory("LOT-3", "2026-02-01")])[0]
    assert medium.recommended_action == "Monitor batch LOT-3 - expires in 79 days"


def test_lot_match_is_exact_and_null_never_matches(spark):
    allocs = [allocation(None), allocation("lot-1"), allocation("LOT-1 ")]
    inv = [inventory(None, "2025-12-01"), inventory("LOT-1", "2025-12-01")]
    assert alerts_for(spark, allocs, inv) == []


def test_trial_and_material_come_from_the_allocation(spark):
    rows = alerts_for(
        spark,
        [allocation("LOT-1", trial="CT-A", material="from allocation")],
        [inventory("LOT-1", "2025-12-01", trial="CT-B", material="from inventory", warehouse="Almacén – Norte")],
    )
    assert (rows[0].trial_alias, rows[0].material_description, rows[0].location) == ("CT-A", "from allocation", "Almacén – Norte")


def test_missing_table_is_an_error(spark, workdir):
    from supplysentry.plans import expiry

    with pytest.raises(Exception):
        expiry.expiry_alerts(spark, workdir).collect()


def test_result_does_not_depend_on_partitioning(spark):
    allocs = [allocation(f"LOT-{k % 7}", order=f"DO-{k}") for k in range(60)]
    inv = [inventory(f"LOT-{k % 7}", f"2025-12-{k % 28 + 1:02d}", lpn=f"L{k}") for k in range(40)]
    a, i, _ = frames(spark, allocs, inv)
    one = ex.expiry_alerts(a.coalesce(1), i.coalesce(1), AS_OF)
    many = ex.expiry_alerts(a.repartition(7), i.repartition(5), AS_OF)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.count() == many.count() > 0
    assert one.where(F.col("severity").isNull()).count() == 0
