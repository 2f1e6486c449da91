import pytest
from builders import frames, inventory

from supplysentry.operators.enrollment import enrollment_demand, enrollment_shortfall
from supplysentry.plans.shortfall import enrollment_based_demand

AS_OF = "2025-11-13T08:00:00"
ENROLLMENT_DDL = "trial_alias string, country string, site string, year bigint, months string"


def enrollment(spark, rows):
    return spark.createDataFrame(rows, ENROLLMENT_DDL)


def test_rate_uses_reported_months_before_the_current_month(spark):
    rows = [
        # Aug 6, Sep 3, Oct 3; Nov is the current month and December is not reported yet.
        ("CT-1", "Norway", "S1", 2025, "1, 1, 1, 1, 1, 1, 1, 4, 2, 1, 9, "),
        ("CT-1", "Norway", "S2", 2025, "0, 0, 0, 0, 0, 0, 0, 2, 1, 2, 9, "),
        # A site with a gap in September: only August and October count for it.
        ("CT-2", "Peru", "S3", 2025, "0, 0, 0, 0, 0, 0, 0, 6, NA, 6, , "),
    ]
    got = {r.trial_alias: r for r in enrollment_demand(enrollment(spark, rows), AS_OF).collect()}
    assert got["CT-1"].enrolled == 12 and got["CT-1"].reported_months == 3
    assert got["CT-1"].monthly_enrollment == 4.0
    assert got["CT-1"].weekly_consumption_rate == pytest.approx(4.0 * 2 / 4.33)
    assert got["CT-2"].monthly_enrollment == 6.0


def test_months_roll_over_the_year(spark):
    rows = [("CT-1", "Norway", "S1", 2024, "0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3"), ("CT-1", "Norway", "S1", 2025, "3, 3, 9, , , , , , , , , ")]
    got = enrollment_demand(enrollment(spark, rows), "2025-02-10T08:00:00").collect()[0]
    # November 2024 .. January 2025: 0, 3 and 3 patients.
    assert (got.enrolled, got.reported_months) == (6, 3)


def test_every_enrolled_trial_has_a_demand_row(spark, workdir):
    rows = [
        ("CT-1", "Norway", "S1", 2025, "0, 0, 0, 0, 0, 0, 0, 4, 4, 4, , "),
        ("CT-2", "Peru", "S2", 2023, "1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1"),
        ("CT-3", "Peru", "S3", 2025, None),
        (None, "Peru", "S4", 2025, "0, 0, 0, 0, 0, 0, 0, 0, 0, 0, , "),
    ]
    # CT-1 has plenty of stock, the others have none.
    _, inv, _ = frames(spark, inventories=[inventory("L", "x", qty=100000.0)])
    enrollment(spark, rows).write.parquet(f"{workdir}/enrollment_rate_report.parquet")
    inv.write.parquet(f"{workdir}/complete_warehouse_inventory.parquet")
    got = {r.trial_alias: tuple(r)[1:] for r in enrollment_based_demand(spark, workdir, AS_OF).collect()}
    assert got == {"CT-1": (12, 3, 4.0, pytest.approx(4.0 * 2 / 4.33)), "CT-2": (0, 0, None, 10.0), "CT-3": (0, 0, None, 10.0), None: (0, 3, 0.0, 0.0)}


def test_shortfall_on_enrollment_and_default_rate(spark):
    rows = [("CT-1", "Norway", "S1", 2025, "0, 0, 0, 0, 0, 0, 0, 10, 10, 10, , ")]
    _, inv, _ = frames(spark, inventories=[inventory("L", "x", qty=15.0), inventory("L", "x", qty=50.0, trial="CT-9", warehouse="B")])
    got = {r.trial_alias: r for r in enrollment_shortfall(enrollment(spark, rows), inv, AS_OF).collect()}
    assert got["CT-1"].weeks_until_stockout == pytest.approx(15 / (10 * 2 / 4.33))
    assert got["CT-1"].severity == "HIGH" and got["CT-1"].monthly_enrollment == 10.0
    assert got["CT-9"].weekly_consumption_rate == 10.0 and got["CT-9"].severity == "MEDIUM"
