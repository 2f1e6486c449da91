"""Fill the findings table with one run per day, resumable after a stop.

Each batch of days is computed in one job (the history operators evaluate
many runs without re-reading the inputs per day) and written with dynamic
partition overwrite, so a batch replaces exactly its own ``run_date``
partitions: a day left half-written by a stopped job is rewritten whole,
and a day appears as exactly one run.  After a batch commits, its days are
appended to a small completion log next to the table; on restart, logged
days are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import to_utc_datetime
from supplysentry.operators import history as hi
from supplysentry.plans import HISTORY_END, HISTORY_START
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.session import scratch_path, unique_name
from supplysentry.sinks.findings import findings_rows, read_findings, write_findings
from supplysentry.sources.tables import MonitoringInputs, read_monitoring_inputs

COMPLETION_LOG_DDL = "run_date DATE, run_timestamp TIMESTAMP, rows BIGINT, completed_at TIMESTAMP"


def completed_days(spark: SparkSession, log_path: str) -> set[dt.date]:
    """Run dates recorded as complete (at most one row per day of the backfilled range)."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(log_path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return set()
    return {r["run_date"] for r in spark.read.schema(COMPLETION_LOG_DDL).parquet(log_path).select("run_date").distinct().collect()}


def backfill_findings(
    spark: SparkSession,
    inputs: MonitoringInputs,
    findings_path: str,
    log_path: str,
    start_date,
    end_date,
    hour: int = 8,
    minute: int = 0,
    days_per_job: int = 10,
    policy: Policy = DEFAULT_POLICY,
    max_jobs: int | None = None,
) -> list[dt.date]:
    """Write one findings run per day from ``start_date`` to ``end_date`` that is not yet complete.

    Returns the days written by this call.  ``max_jobs`` stops after that
    many batches (the remaining days are left for a later call).
    """
    first, last = to_utc_datetime(start_date).date(), to_utc_datetime(end_date).date()
    done = completed_days(spark, log_path)
    todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in todo if d not in done]
    written: list[dt.date] = []
    for n, i in enumerate(range(0, len(todo), days_per_job)):
        if max_jobs is not None and n >= max_jobs:
            break
        batch = todo[i : i + days_per_job]
        runs = [dt.datetime.combine(d, dt.time(hour, minute), dt.timezone.utc) for d in batch]
        alerts = hi.alert_history(inputs.allocations, inputs.inventory, inputs.visits, runs, policy)
        rows = findings_rows(alerts, F.col("as_of"))
        observed = Observation(unique_name(f"backfill_{n}"))
        per_day = [F.count_if(F.col("run_date") == F.lit(d)).alias(d.isoformat()) for d in batch]
        write_findings(rows.observe(observed, *per_day), findings_path)
        counts = observed.get
        log = spark.createDataFrame(
            [(d, r, int(counts[d.isoformat()])) for d, r in zip(batch, runs)], "run_date date, run_timestamp timestamp, rows long"
        ).withColumn("completed_at", F.current_timestamp())
        log.write.mode("append").parquet(log_path)
        written.extend(batch)
    return written


def findings_daily_backfill(
    spark: SparkSession,
    tables_dir: str,
    start_date=HISTORY_START,
    end_date=HISTORY_END,
    work_dir: str | None = None,
    days_per_job: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill daily runs into a findings table under ``work_dir``; rows per day, type and severity."""
    root = work_dir or scratch_path(spark, "findings-backfill")
    findings_path, log_path = f"{root}/findings", f"{root}/completed_runs"
    inputs = read_monitoring_inputs(spark, tables_dir)
    backfill_findings(spark, inputs, findings_path, log_path, start_date, end_date, days_per_job=days_per_job, policy=policy)
    return findings_counts(spark, findings_path)


def findings_counts(spark: SparkSession, findings_path: str) -> DataFrame:
    """Findings rows per run date, alert type and severity."""
    return read_findings(spark, findings_path).groupBy("run_date", "alert_type", "severity").agg(F.count(F.lit(1)).alias("rows"))
