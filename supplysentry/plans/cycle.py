"""The monitoring cycle and the jobs around its two sinks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, to_utc_datetime
from supplysentry.operators import history as hi
from supplysentry.plans import SNAPSHOT_AS_OF
from supplysentry.plans.report import run_alerts
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.session import scratch_path
from supplysentry.sinks.findings import FINDINGS_COLUMNS, ensure_findings_table, findings_rows, read_findings, save_findings
from supplysentry.sinks.payload import read_payload_summary, write_payload


def run_cycle(
    spark: SparkSession,
    tables_dir: str,
    findings_path: str,
    out_dir: str,
    as_of=SNAPSHOT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    prefix: str = "alert_output_",
    findings_table: str | None = None,
) -> DataFrame:
    """Detect both risks, append them to the findings table and write the payload document.

    A second call for the same run replaces its findings and its payload.  The alerts are computed once and persisted (memory, spilling to disk) so
    both sinks read the same rows; a lost executor's blocks are recomputed
    from the inputs.  Returns one row: run id, rows saved, payload path and
    the summary counts read back from the payload.
    """
    alerts = run_alerts(spark, tables_dir, as_of, policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        saved = save_findings(alerts, findings_path, as_of, findings_table)
        path = write_payload(alerts, out_dir, as_of, prefix)
        report = read_payload_summary(spark, path, with_severities=True)
        return report.select(
            "run_id",
            F.lit(path).alias("payload_path"),
            F.lit(saved).cast("long").alias("saved"),
            "total_alerts",
            "critical",
            "high",
            "medium",
            "expiry_count",
            "shortfall_count",
        )
    finally:
        alerts.unpersist()


def monitoring_cycle(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One monitoring run into a fresh findings table and payload folder under ``work_dir``.

    ``work_dir`` defaults to a new folder under the session's checkpoint directory.
    """
    root = work_dir or scratch_path(spark, "monitoring-cycle")
    return run_cycle(spark, tables_dir, f"{root}/findings", f"{root}/payload", as_of, policy)


def findings_append(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Save the run at ``as_of`` and the run a day later into a fresh findings table; return every row."""
    root = work_dir or scratch_path(spark, "findings-append")
    path = f"{root}/findings"
    first = to_utc_datetime(as_of)
    for run in (first, first + dt.timedelta(days=1)):
        save_findings(run_alerts(spark, tables_dir, run, policy), path, run)
    return read_findings(spark, path).select(*FINDINGS_COLUMNS)


def findings_latest_per_alert(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest state of each alert over the findings runs at ``as_of`` and a day later."""
    findings = findings_append(spark, tables_dir, as_of, work_dir, policy)
    return hi.latest_per_alert(findings)


def payload_json_write(
    spark: SparkSession,
    tables_dir: str,
    as_of=SNAPSHOT_AS_OF,
    work_dir: str | None = None,
    prefix: str = "alert_output_",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the payload at ``as_of`` and return what is parsed back from it."""
    root = work_dir or scratch_path(spark, "payload")
    path = write_payload(run_alerts(spark, tables_dir, as_of, policy), root, as_of, prefix)
    return read_payload_summary(spark, path)


def findings_table_create(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Create the findings catalog table in a fresh database, append the run at ``as_of`` through it, and describe it.

    One row: table name, whether the catalog has it, its column count, rows and runs.
    """
    root = work_dir or scratch_path(spark, "findings-table")
    database = f"findings_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")
    name = f"{database}.supply_findings"
    exists = ensure_findings_table(spark, name, f"{root}/findings")
    findings_rows(run_alerts(spark, tables_dir, as_of, policy), as_of_column(as_of)).write.insertInto(name)
    table = spark.table(name)
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("run_timestamp").alias("runs")).select(
        F.lit(name).alias("table_name"),
        F.lit(exists).alias("table_exists"),
        F.lit(len(table.columns)).cast("int").alias("column_count"),
        "rows",
        "runs",
    )


def findings_run_retry(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF, work_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Save a run, one six hours later and the first again into a fresh named table; count its alerts per run, type and severity."""
    root = work_dir or scratch_path(spark, "findings-retry")
    name = f"supply_findings_{uuid.uuid4().hex[:8]}"
    ensure_findings_table(spark, name, f"{root}/findings")
    first = to_utc_datetime(as_of)
    for run in (first, first + dt.timedelta(hours=6), first):
        save_findings(run_alerts(spark, tables_dir, run, policy), f"{root}/findings", run, name)
    return spark.table(name).groupBy("run_timestamp", "alert_type", "severity").agg(F.count("*").alias("alerts"))
