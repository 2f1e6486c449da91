"""Results do not depend on the session time zone."""

from builders import allocation, frames, inventory, visit

from supplysentry.operators import alerts as al
from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf

AS_OF = "2025-11-13T08:00:00"


def run(spark):
    a, i, v = frames(
        spark,
        [allocation("LOT-1"), allocation("LOT-2", order="DO-2")],
        [inventory("LOT-1", "2025-11-13"), inventory("LOT-2", "2026-02-12"), inventory("LOT-9", "x", qty=1.0, trial="CT-9")],
        [visit("CT-1", "P1", "2025-08-13")],
    )
    alerts = al.alerts_union(ex.expiry_alerts(a, i, AS_OF), sf.shortfall_predictions(v, i, AS_OF))
    return sorted(map(tuple, alerts.collect()), key=repr), al.run_header(alerts, AS_OF).collect()


def test_same_results_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(run(spark))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    header = results[0][1][0]
    assert (header.run_id, header.run_timestamp, header.first_expiry, header.first_shortage) == (
        "WD-2025-11-13-080000", "2025-11-13T08:00:00", "2025-11-13", "2025-11-14")
