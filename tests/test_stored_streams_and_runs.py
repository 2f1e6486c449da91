"""Streams over tables stored as folders, and findings runs that are saved again."""

import os

import pytest
from conftest import data_dir

from supplysentry.plans import cycle, expiry, report, shortfall, streaming, visits
from supplysentry.plans.backfill import backfill_findings
from supplysentry.sinks.findings import convert_findings, ensure_findings_table, read_findings, save_findings
from supplysentry.sources.tables import MONITORING_TABLES, read_monitoring_inputs, read_table


def rows(df, columns=None):
    return sorted(map(repr, (df.select(*columns) if columns else df).collect()))


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streaming.streaming_visit_consumption, shortfall.visit_consumption),
        (streaming.streaming_monthly_visit_counts, visits.monthly_visit_counts),
        (streaming.streaming_shortfall_predictions, shortfall.shortfall_predictions),
        (streaming.streaming_expiry_alerts, expiry.expiry_alerts),
    ],
)
def test_stream_over_part_files_equals_batch(spark, workdir, stream, batch):
    for name in MONITORING_TABLES:
        read_table(spark, name, data_dir("sf0.001")).repartition(3).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    expected = batch(spark, workdir)
    got = stream(spark, workdir)
    shared = [c for c in got.columns if c in expected.columns]
    assert expected.count() > 0 and rows(got, shared) == rows(expected, shared)


def test_saving_a_run_again_replaces_it_and_backfill_leaves_other_runs(spark, workdir):
    tables, path = data_dir("sf0.001"), os.path.join(workdir, "findings")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS runs_db LOCATION '{workdir}/db'")
    ensure_findings_table(spark, "runs_db.findings", path)
    report_of = lambda: cycle.run_cycle(spark, tables, path, os.path.join(workdir, "out"), "2025-11-13T14:00:00", findings_table="runs_db.findings").first()
    first, again = report_of(), report_of()
    assert first == again and first.saved == read_findings(spark, path).count() == spark.table("runs_db.findings").count()
    backfill_findings(spark, read_monitoring_inputs(spark, tables), path, os.path.join(workdir, "log"), "2025-11-13", "2025-11-13")
    runs = {r.run_timestamp.hour: r["count"] for r in read_findings(spark, path).groupBy("run_timestamp").count().collect()}
    assert len(runs) == 2 and runs[14] == first.saved


def test_runs_within_a_second_stay_apart_and_a_retry_may_find_nothing(spark, workdir):
    tables, path = data_dir("sf0.001"), os.path.join(workdir, "findings")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS retries_db LOCATION '{workdir}/db'")
    ensure_findings_table(spark, "retries_db.findings", path)
    alerts = report.run_alerts(spark, tables, "2025-11-13T08:00:00")
    first = save_findings(alerts, path, "2025-11-13T08:00:00", "retries_db.findings")
    second = save_findings(alerts.limit(3), path, "2025-11-13T08:00:00.500000", "retries_db.findings")
    counts = lambda: sorted(r["count"] for r in spark.table("retries_db.findings").groupBy("run_timestamp").count().collect())
    assert counts() == [3, first] and second == 3
    assert save_findings(alerts.where("false"), path, "2025-11-13T08:00:00", "retries_db.findings") == 0
    spark.catalog.refreshTable("retries_db.findings")
    assert counts() == [3] and read_findings(spark, path).count() == 3


def test_findings_in_an_earlier_layout_are_named_and_converted(spark, workdir):
    old, new = os.path.join(workdir, "old"), os.path.join(workdir, "new")
    save_findings(report.run_alerts(spark, data_dir("sf0.001"), "2025-11-13T08:00:00"), new, "2025-11-13T08:00:00")
    table = read_findings(spark, new)
    table.write.partitionBy("run_date").parquet(old)
    with pytest.raises(ValueError, match="convert_findings"):
        read_findings(spark, old)
    convert_findings(spark, old, os.path.join(workdir, "converted"))
    assert rows(read_findings(spark, os.path.join(workdir, "converted"))) == rows(table)


def test_every_alert_has_its_bucket_and_the_payload_its_order(spark):
    members = report.alert_bucket_members(spark, data_dir("sf0.001")).collect()
    for bucket in {(m.alert_type, m.severity) for m in members}:
        inside = [m for m in members if (m.alert_type, m.severity) == bucket]
        assert {m.n for m in inside} == {len(inside)}
    import json

    lines = sorted(report.alert_payload(spark, data_dir("sf0.001")).collect(), key=lambda r: (r.section, r.element, r.chunk))
    assert json.loads("".join(r.line for r in lines))["summary"]["total_alerts"] == len(members)
