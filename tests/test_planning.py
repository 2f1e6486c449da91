import datetime as dt
from decimal import Decimal

from builders import allocation, frames, inventory

from supplysentry.operators import planning

AS_OF = "2025-11-13T08:00:00"


def test_lot_serves_its_orders_by_date_then_id(spark):
    allocs = [
        allocation("LOT-1", order="DO-3", qty=4), allocation("LOT-1", order="DO-2", qty=5), allocation("LOT-1", order="DO-1", qty=5),
        allocation("LOT-1", order="DO-9", qty=1), allocation("LOT-2", order="DO-1", qty=-3), allocation(None, order="DO-1"),
        allocation("LOT-1", order="DO-0", status="Closed", qty=50),
    ]
    a, i, _ = frames(spark, allocs, [inventory("LOT-1", "2026-01-01", 7.5), inventory("LOT-1", "unknown", 3.0), inventory("LOT-1", "unknown", None)])
    orders = spark.createDataFrame([("DO-3", "2025-01-01"), ("DO-3", "2025-01-01"), ("DO-2", "2025-02-01"), ("DO-1", "2025-02-01")], "order_number string, order_date string")
    got = {(r.order_id, r.batch_lot): (r.requested, r.on_hand, r.filled, r.missing) for r in planning.open_order_fill_forecast(a, i, orders).collect()}
    stock = Decimal("10.5")
    assert got == {
        ("DO-3", "LOT-1"): (4, stock, 4, 0),
        ("DO-1", "LOT-1"): (5, stock, 5, 0),
        ("DO-2", "LOT-1"): (5, stock, Decimal("1.5"), Decimal("3.5")),
        ("DO-9", "LOT-1"): (1, stock, 0, 1),
        ("DO-1", "LOT-2"): (0, 0, 0, 0),
    }


def test_overdue_shipments_per_material(spark):
    a, _, _ = frames(spark, [allocation("L", order="DO-1", qty=2), allocation("L", order="DO-1", qty=2), allocation("L", order="DO-1", material=None, qty=None)])
    rows = [
        ("DO-1", "CT-1", "S1", "Released", "2025-02-09", None), ("DO-1", "CT-1", "S1", "Released", "2025-02-09", None),
        ("DO-2", "CT-1", "S9", "Created", "2025-11-12", None), ("DO-3", "CT-1", "S1", "Created", "2025-11-13", None),
        ("DO-4", "CT-1", "S1", "Created", "2025-01-01", "2025-01-02"), ("DO-5", "CT-1", "S1", "Closed", "2025-01-01", None),
    ]
    orders = spark.createDataFrame(rows, "order_number string, trial_alias string, site_id string, status string, requested_delivery_date string, actual_delivery_date string")
    enrollment = spark.createDataFrame([("S1", "Norway"), ("S1", "Norway")], "site string, country string")
    found = planning.outstanding_site_shipments(orders, a, enrollment, AS_OF).collect()
    got = sorted(((r.order_number, r.material_description, r.package_count, r.country, r.days_outstanding) for r in found), key=str)
    assert got == [("DO-1", "Capsule", 4, "Norway", 277), ("DO-1", None, 0, "Norway", 277), ("DO-2", None, 0, None, 1)]


def test_waste_counts_what_earlier_lots_used(spark):
    # 7 visits in two months, 2 packages each, give 7 / 4.33 a week; without visits the rate is 10.
    stock = [(5, 3.0), (12, 20.0), (13, 1.0), (40, 30.0), (400, 50.0), (-1, 9.0), (3, -4.0)]
    day = lambda d: (dt.date(2025, 11, 14) + dt.timedelta(days=d)).isoformat()
    _, i, v = frames(spark, inventories=[inventory("L", day(d), q) for d, q in stock])
    got = [(r.quantity, r.used, r.wasted) for r in planning.projected_expiry_waste(v, i, AS_OF).orderBy("expiry_date").collect()]
    gone, expected = 0.0, []
    for d, q in stock[:5]:
        used = min(q, 10 * d / 7 - gone)
        gone += used
        expected.append((q, used, q - used))
    assert len(got) == len(expected)
    assert all(abs(x - y) < 1e-9 for a, b in zip(got, expected) for x, y in zip(a, b))


def test_surplus_meets_needs_elsewhere(spark):
    _, i, v = frames(spark, inventories=[
        inventory("L1", "2025-11-21", 100.0, warehouse="A"), inventory("L2", "2027-11-21", 30.0, warehouse="B"),
        inventory("L3", "2027-11-21", 30.0, warehouse="C", material="Other"), inventory("L4", "2027-11-21", 30.0, warehouse="D", trial=None),
    ])
    (row,) = planning.stock_reallocation_options(v, i, AS_OF).collect()
    assert (row.from_location, row.to_location, row.severity, row.need) == ("A", "B", "HIGH", 50.0)
    assert abs(row.surplus - 90.0) < 1e-9 and row.movable == 50.0
