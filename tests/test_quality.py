import datetime as dt

from builders import allocation, frames, inventory, visit

from supplysentry.operators import quality as qu
from supplysentry.operators import visits as vo


def test_quarantine_reasons(spark):
    texts = [None, "", "   ", "\t", "unknown", "08/03/2026", "2026-02-30", "2026-02-28"]
    _, i, _ = frames(spark, inventories=[inventory("L", t, lpn=f"LPN{k}") for k, t in enumerate(texts)])
    got = {r.wh_lpn_number: r.reason for r in qu.expiry_quarantine(i).collect()}
    assert got == {"LPN0": "missing", "LPN1": "blank", "LPN2": "blank", "LPN3": "blank",
                   "LPN4": "unparseable", "LPN5": "unparseable", "LPN6": "unparseable"}


def test_visit_date_validation_has_all_reasons(spark):
    _, _, v = frames(spark, visits=[visit("CT-1", "P1", d) for d in ("2025-01-01", None, "2025-13-01", "2025-1-1")])
    assert {r.reason: r.rows for r in qu.visit_date_validation(v).collect()} == {"valid": 1, "missing": 1, "invalid": 2}
    _, _, empty = frames(spark)
    assert {r.reason: r.rows for r in qu.visit_date_validation(empty).collect()} == {"valid": 0, "missing": 0, "invalid": 0}


def test_canonical_alias_laws(spark):
    raws = ["ct-1234-abc", " CT-1234-ABC ", "CT-1234-abc\t", "ct-é"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    once = df.select(qu.canonical_alias(df["raw"]).alias("c"))
    twice = once.select(qu.canonical_alias(once["c"]).alias("c"))
    assert [r.c for r in once.collect()] == ["CT-1234-ABC", "CT-1234-ABC", "CT-1234-ABC", "CT-é"]
    assert once.collect() == twice.collect()


def test_alias_variants_count_each_source(spark):
    a, i, v = frames(
        spark,
        [allocation("L", trial="ct-1"), allocation("L", trial=None)],
        [inventory("L", "x", trial="CT-1 ")],
        [visit("CT-1", "P1", "2025-01-01"), visit("CT-1", "P2", "2025-01-02")],
    )
    got = {r.raw_alias: (r.canonical_alias, r.visit_rows, r.inventory_rows, r.allocation_rows) for r in qu.trial_alias_variants(v, i, a).collect()}
    assert got == {"CT-1": ("CT-1", 2, 0, 0), "CT-1 ": ("CT-1", 0, 1, 0), "ct-1": ("CT-1", 0, 0, 1)}


def test_late_entries(spark):
    utc = dt.timezone.utc
    rows = [
        visit("CT-1", "P1", "2025-01-01", dt.datetime(2025, 1, 31, 0, 0, tzinfo=utc)),  # exactly 30 days: not late
        visit("CT-1", "P2", "2025-01-01", dt.datetime(2025, 1, 31, 0, 0, 1, tzinfo=utc)),  # just over 30 days
        visit("CT-2", "P3", "2025-03-10", dt.datetime(2025, 3, 8, 12, 0, tzinfo=utc)),  # keyed in ahead of the visit
        visit("CT-2", "P4", None, dt.datetime(2025, 3, 8, tzinfo=utc)),
    ]
    _, _, v = frames(spark, visits=rows)
    got = {r.trial_alias: (r.visits, r.late_visits, r.max_delay_days) for r in qu.late_entry_visits(v, 30).collect()}
    assert got == {"CT-1": (2, 1, 30), "CT-2": (1, 0, -2)}


def test_allocations_without_inventory_keep_null_lots_and_repeats(spark):
    a, i, _ = frames(spark, [allocation(None), allocation("LOT-X"), allocation("LOT-X"), allocation("LOT-1"), allocation("LOT-9", status="Closed")],
                     [inventory("LOT-1", "x")])
    got = sorted((r.material_component_batch or "") for r in qu.allocations_without_inventory(a, i).collect())
    assert got == ["", "LOT-X", "LOT-X"]


def test_duplicate_rows_are_grouped_by_short_keys(spark):
    rows = [("a", None, 0.0, [1]), ("a", None, -0.0, [1]), (None, "a", 0.0, [1]), ("a", None, 0.0, [2]), ("1:a", "", None, None), ("1", ":a", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double, `a.b` array<int>")
    counted = qu.duplicate_rows("t", df)
    assert tuple(counted.first()) == ("t", 6, 5, 1)
    shuffled = [line for line in counted._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("x#" in line or "y#" in line for line in shuffled)


def test_duplicate_rows_compare_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a")], "k int, v string")
    r = qu.duplicate_rows("t", df).collect()[0]
    assert (r.row_count, r.distinct_rows, r.repeated_rows) == (4, 3, 1)


def test_enrollment_unpack_skips_gaps_and_text(spark):
    df = spark.createDataFrame([("CT-1", "NO", "S1", 2025, "5, NA, 0, , x1, 7")], "trial_alias string, country string, site string, year bigint, months string")
    got = [(r.month, r.enrolled) for r in vo.enrollment_months(df).orderBy("month").collect()]
    assert got == [(1, 5), (3, 0), (6, 7)]
