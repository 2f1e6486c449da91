import glob
import json
import os

from builders import allocation, frames, inventory, visit, write_tables
from pyspark.sql import functions as F

from supplysentry.operators import alerts as al
from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf
from supplysentry.plans import cycle
from supplysentry.sinks.findings import findings_rows, read_findings, save_findings, write_findings
from supplysentry.sinks.payload import read_payload_summary, write_payload

AS_OF = "2025-11-13T08:00:00"


def sample(spark):
    allocs = [allocation("LOT-1", order="DO-1"), allocation("LOT-1", order="DO-1"), allocation("LOT-2", order="DO-2")]
    inv = [
        inventory("LOT-1", "2025-11-20"),
        inventory("LOT-2", "2026-01-20", qty=None, warehouse='Depot "B", north'),
        inventory("LOT-3", "x", qty=12.0, trial="CT-2"),
    ]
    visits = [visit("CT-1", "P1", "2025-10-01")]
    a, i, v = frames(spark, allocs, inv, visits)
    return al.alerts_union(ex.expiry_alerts(a, i, AS_OF), sf.shortfall_predictions(v, i, AS_OF))


def empty(spark):
    a, i, v = frames(spark)
    return al.alerts_union(ex.expiry_alerts(a, i, AS_OF), sf.shortfall_predictions(v, i, AS_OF))


def read_document(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return json.loads("".join(open(p, encoding="utf-8").read() for p in parts))


def test_union_keeps_duplicates_and_details_keep_nulls(spark):
    rows = sample(spark).collect()
    expiry = [r for r in rows if r.alert_type == "EXPIRY_ALERT"]
    assert len(expiry) == 3 and len({r.details for r in expiry}) == 2
    short = [json.loads(r.details) for r in rows if r.alert_type == "SHORTFALL_PREDICTION"]
    assert {"total_patients": None, "visits_per_month": None} in short


def test_summary_and_buckets_agree(spark):
    alerts = sample(spark)
    s = al.alert_summary(alerts).collect()[0]
    buckets = al.alert_buckets(alerts).collect()
    assert len(buckets) == 6 and sum(b.n for b in buckets) == s.total_alerts == s.critical + s.high + s.medium
    assert all(len(b.alerts) == b.n for b in buckets)


def test_no_alerts_gives_zero_summary_and_empty_buckets(spark, workdir):
    alerts = empty(spark)
    assert tuple(al.alert_summary(alerts).collect()[0]) == (0, 0, 0, 0)
    assert [(b.n, b.alerts) for b in al.alert_buckets(alerts).collect()] == [(0, [])] * 6
    assert save_findings(alerts, os.path.join(workdir, "findings"), AS_OF) == 0
    assert not glob.glob(os.path.join(workdir, "findings", "run_date=*"))
    doc = read_document(write_payload(alerts, workdir, AS_OF))
    assert doc["summary"] == {"total_alerts": 0, "critical": 0, "high": 0, "medium": 0}
    assert doc["expiry_alerts"] == {"critical": [], "high": [], "medium": []}


def test_payload_is_one_json_document_with_every_alert(spark, workdir):
    alerts = sample(spark)
    path = write_payload(alerts, workdir, AS_OF)
    assert path.endswith("alert_output_20251113_080000.json")
    doc = read_document(path)
    assert doc["run_id"] == "WD-2025-11-13-080000" and doc["run_timestamp"] == "2025-11-13T08:00:00"
    total = sum(len(v) for k in ("expiry_alerts", "shortfall_predictions") for v in doc[k].values())
    assert total == doc["summary"]["total_alerts"] == alerts.count()
    e = doc["expiry_alerts"]["critical"][0]
    assert set(e) == {"alert_type", "severity", "trial_alias", "location", "batch_lot", "material_description", "expiry_date",
                      "days_until_expiry", "current_quantity", "details", "recommended_action"}
    assert set(e["details"]) == {"order_id", "order_status"}
    s = read_payload_summary(spark, path).collect()[0]
    assert (s.file_name, s.total_alerts, s.expiry_count + s.shortfall_count) == (os.path.basename(path), total, total)


def test_payload_packs_many_copies_of_one_alert(spark, workdir, monkeypatch):
    from supplysentry.sinks import payload

    monkeypatch.setattr(payload, "COPIES_PER_LINE", 2)
    allocs = [allocation("LOT-1", order="DO-1")] * 5
    a, i, v = frames(spark, allocs, [inventory("LOT-1", "2025-11-20")])
    alerts = al.alerts_union(ex.expiry_alerts(a, i, AS_OF), sf.shortfall_predictions(v, i, AS_OF))
    doc = read_document(write_payload(alerts, workdir, AS_OF))
    assert len(doc["expiry_alerts"]["critical"]) == 5


def test_two_saves_double_the_rows_with_unique_ids(spark, workdir):
    alerts = sample(spark)
    path = os.path.join(workdir, "findings")
    n = save_findings(alerts, path, AS_OF)
    assert save_findings(alerts, path, "2025-11-14T08:00:00") == n
    rows = read_findings(spark, path)
    assert rows.count() == 2 * n and rows.select("id").distinct().count() == 2 * n
    assert rows.select("run_timestamp").distinct().count() == 2
    assert rows.where(F.col("email_sent") | F.col("acknowledged") | F.col("acknowledged_by").isNotNull()).count() == 0


def test_many_runs_are_stored_small_and_unsorted(spark, workdir):
    path, key = os.path.join(workdir, "findings"), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    alerts = sample(spark).limit(1).crossJoin(spark.range(0, 40_000, 1, 2).select((F.col("id") % 4).alias("day")))
    as_of = F.timestamp_seconds(F.lit(1_763_000_000) + F.col("day") * 86_400)
    write_findings(findings_rows(alerts, as_of), path)
    stored = read_findings(spark, path)
    assert stored.select("id").distinct().count() == 40_000 and stored.select("run_date").distinct().count() == 4
    assert sum(map(os.path.getsize, glob.glob(f"{path}/*/*/*.parquet"))) < 20 * 40_000
    assert spark.conf.get(key) == before


def test_monitoring_cycle_reports_what_it_wrote(spark, workdir):
    tables = write_tables(
        spark,
        os.path.join(workdir, "tables"),
        [allocation("LOT-1")],
        [inventory("LOT-1", "2025-11-20"), inventory("LOT-9", "x", qty=5.0, trial="CT-9")],
        [visit("CT-1", "P1", "2025-10-01")],
    )
    r = cycle.monitoring_cycle(spark, tables, AS_OF, os.path.join(workdir, "run")).collect()[0]
    assert r.saved == r.total_alerts == r.expiry_count + r.shortfall_count == 2
    assert (r.critical, r.high, r.medium) == (2, 0, 0)


def test_findings_catalog_table_has_defaults(spark, workdir):
    from supplysentry.functions.dates import as_of_column
    from supplysentry.sinks.findings import FINDINGS_COLUMNS, ensure_findings_table, findings_rows

    spark.sql(f"CREATE DATABASE IF NOT EXISTS findings_test_db LOCATION '{workdir}/db'")
    name = "findings_test_db.supply_findings"
    assert ensure_findings_table(spark, name, f"{workdir}/findings")
    assert ensure_findings_table(spark, name, f"{workdir}/findings")
    assert spark.table(name).columns == [*FINDINGS_COLUMNS, "run_micros"]
    findings_rows(sample(spark), as_of_column(AS_OF)).write.insertInto(name)
    spark.sql(f"INSERT INTO {name} (id, run_timestamp, alert_type, run_date) VALUES ('x', TIMESTAMP'2025-01-01 00:00:00', 'EXPIRY_ALERT', DATE'2025-01-01')")
    row = spark.table(name).where("id = 'x'").collect()[0]
    assert row.email_sent is False and row.acknowledged is False and row.created_at is not None
    assert spark.table(name).count() == sample(spark).count() + 1
