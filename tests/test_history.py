import datetime as dt
import os

from builders import allocation, frames, inventory, visit, write_tables
from pyspark.sql import functions as F

from supplysentry.functions.dates import daily_runs
from supplysentry.operators import alerts as al
from supplysentry.operators import expiry as ex
from supplysentry.operators import history as hi
from supplysentry.operators import shortfall as sf
from supplysentry.plans import backfill
from supplysentry.sinks.findings import PARTITION_COLUMNS, read_findings
from supplysentry.sources.tables import read_monitoring_inputs


def inputs(spark):
    allocs = [allocation("LOT-1", order="DO-1"), allocation("LOT-2", order="DO-2"), allocation("LOT-2", order="DO-2")]
    inv = [inventory("LOT-1", "2025-12-14"), inventory("LOT-2", "2026-02-05"), inventory("LOT-3", "x", qty=25.0)]
    visits = [visit("CT-1", f"P{k}", f"2025-08-{10 + k:02d}") for k in range(8)] + [visit("CT-1", "P1", "2025-12-24")]
    return frames(spark, allocs, inv, visits)


def test_each_day_equals_a_single_run(spark):
    a, i, v = inputs(spark)
    history = hi.alert_history(a, i, v, daily_runs("2025-11-08", "2025-11-20")).cache()
    for day in range(8, 21):
        as_of = dt.datetime(2025, 11, day, 8, tzinfo=dt.timezone.utc)
        single = al.alerts_union(ex.expiry_alerts(a, i, as_of), sf.shortfall_predictions(v, i, as_of))
        same_day = history.where(F.col("run_date") == as_of.date()).drop("as_of", "run_date", "order_id")
        assert single.exceptAll(same_day).count() == 0 and same_day.exceptAll(single).count() == 0, day


def test_escalations_and_first_seen(spark):
    a, i, v = inputs(spark)
    history = hi.alert_timelines(a, i, v, daily_runs("2025-11-12", "2025-11-16"))
    esc = {(r.batch_lot, r.run_date, r.from_severity, r.to_severity) for r in hi.severity_escalations(history).collect()}
    # LOT-1 expires 2025-12-14: 30 days (HIGH) on 11-13, 29 days (CRITICAL) on 11-14.
    assert ("LOT-1", dt.date(2025, 11, 14), "HIGH", "CRITICAL") in esc
    seen = {r.batch_lot: (r.first_run_date, r.days_alerted) for r in hi.first_seen(history).collect() if r.batch_lot}
    assert seen["LOT-2"][1] == seen["LOT-1"][1] == 5


def test_timelines_equal_those_of_the_whole_history(spark):
    a, i, v = inputs(spark)
    # The same lot and order twice: the row that expires first decides.
    i = i.unionByName(frames(spark, [], [inventory("LOT-2", "2025-12-20")], [])[1])
    runs = daily_runs("2025-11-01", "2025-11-30")
    got, want = hi.alert_timelines(a, i, v, runs), hi.timelines(hi.alert_history(a, i, v, runs))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_episodes_end_at_gaps(spark):
    # Made up for the test: an alert on days 1, 2, 4 and 6 to 8, worst on day 7, and one on a single day.
    rows = [("LOT-1", day, "CRITICAL" if day == 7 else "MEDIUM") for day in (1, 2, 4, 6, 7, 8)] + [("LOT-2", 3, "HIGH")]
    history = spark.createDataFrame([("EXPIRY_ALERT", "CT-1", None, lot, "kit", "DO-1", dt.date(2025, 11, day), sev) for lot, day, sev in rows],
                                    "alert_type string, trial_alias string, location string, batch_lot string, material_description string, order_id string, run_date date, severity string")
    found = {(r.batch_lot, r.episode, r.first_run_date.day, r.last_run_date.day, r["days"], r.worst_severity) for r in hi.episodes(hi.timelines(history)).collect()}
    assert found == {("LOT-1", 1, 1, 2, 2, "MEDIUM"), ("LOT-1", 2, 4, 4, 1, "MEDIUM"), ("LOT-1", 3, 6, 8, 3, "CRITICAL"), ("LOT-2", 1, 3, 3, 1, "HIGH")}


def test_backfill_resumes_without_repeating_days(spark, workdir):
    a, i, v = inputs(spark)
    folder = os.path.join(workdir, "in")
    write_tables(spark, folder, [tuple(r) for r in a.collect()], [tuple(r) for r in i.collect()], [tuple(r) for r in v.collect()])
    data = read_monitoring_inputs(spark, folder)
    findings, log = os.path.join(workdir, "findings"), os.path.join(workdir, "log")
    first = backfill.backfill_findings(spark, data, findings, log, "2025-11-01", "2025-11-10", days_per_job=3, max_jobs=1)
    assert first == [dt.date(2025, 11, d) for d in (1, 2, 3)]
    # A stopped job left rows for a day it never finished; the restart must replace them.
    later = F.col("run_timestamp") + F.expr("INTERVAL 4 DAYS")
    stale = read_findings(spark, findings).where(F.col("run_date") == dt.date(2025, 11, 1)).withColumn("run_timestamp", later)
    stale = stale.withColumn("run_date", F.lit(dt.date(2025, 11, 5))).withColumn("run_micros", F.unix_micros("run_timestamp").cast("string"))
    stale.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(findings)
    rest = backfill.backfill_findings(spark, data, findings, log, "2025-11-01", "2025-11-10", days_per_job=3)
    assert rest == [dt.date(2025, 11, d) for d in range(4, 11)]
    assert backfill.backfill_findings(spark, data, findings, log, "2025-11-01", "2025-11-10") == []
    table = read_findings(spark, findings)
    runs = {r.run_date: r.n for r in table.groupBy("run_date").agg(F.count_distinct("run_timestamp").alias("n")).collect()}
    assert set(runs.values()) == {1}
    expected = hi.alert_history(data.allocations, data.inventory, data.visits, daily_runs("2025-11-01", "2025-11-10"))
    got = table.groupBy("run_date").count()
    want = expected.groupBy("run_date").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
