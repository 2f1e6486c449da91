from builders import allocation, frames, inventory

from supplysentry.operators.logistics import fastest_lanes, shipping_lead_time_check

AS_OF = "2025-11-13T08:00:00"


def test_fastest_lane_parses_days_and_breaks_ties(spark):
    lanes = spark.createDataFrame(
        [("DEU-ROAD", "9 days", "Germany"), ("DEU-AIR", "3 days", "Germany"), ("DEU-CRT", "3 days", "Germany"),
         ("DEU-SEA", "soon", "Germany"), ("NOR-AIR", "1 day", "Norway")],
        "ip_helper string, ip_timeline string, country_name string",
    )
    got = {r.country_name: (r.lead_days, r.fastest_lane) for r in fastest_lanes(lanes).collect()}
    assert got == {"Germany": (3, "DEU-AIR"), "Norway": (1, "NOR-AIR")}


def test_reachable_when_lane_fits_in_days_left(spark):
    allocs = [allocation("LOT-1", order="DO-1"), allocation("LOT-2", order="DO-2"), allocation("LOT-3", order="DO-3")]
    # 2025-11-23 is 9 days away at 08:00; 2025-11-22 is 8 days away.
    inv = [inventory("LOT-1", "2025-11-23"), inventory("LOT-2", "2025-11-22"), inventory("LOT-3", "2025-11-30")]
    a, i, _ = frames(spark, allocs, inv)
    orders = spark.createDataFrame(
        [("DO-1", "S1"), ("DO-1", "S1"), ("DO-2", "S1"), ("DO-3", "S9")], "order_number string, site_id string"
    )
    enrollment = spark.createDataFrame([("S1", "Germany")], "site string, country string")
    lanes = spark.createDataFrame([("DEU-ROAD", "9 days", "Germany")], "ip_helper string, ip_timeline string, country_name string")
    got = {r.batch_lot: (r.days_until_expiry, r.lead_days, r.margin_days, r.reachable) for r in
           shipping_lead_time_check(a, i, orders, enrollment, lanes, AS_OF).collect()}
    assert got == {"LOT-1": (9, 9, 0, True), "LOT-2": (8, 9, -1, False), "LOT-3": (16, None, None, None)}
