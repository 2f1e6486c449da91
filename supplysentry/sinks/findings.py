"""The append-only findings table.

Layout: Parquet, partitioned by run date and by the run's exact time.  One run is one write job, so a
failed run commits nothing (file commit is close to, but weaker than, a
database transaction: a crash inside the final commit step can leave some
files; the daily backfill recovers from that by overwriting whole days).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplysentry.session import unique_name

from supplysentry.functions.dates import as_of_column, epoch_micros, to_utc_datetime, utc_date
from supplysentry.operators.alerts import ALERT_COLUMNS
from supplysentry.policy import ALERT_TYPES

FINDINGS_DDL = """
    id STRING,
    run_timestamp TIMESTAMP,
    alert_type STRING,
    severity STRING,
    trial_alias STRING,
    location STRING,
    batch_lot STRING,
    material_description STRING,
    expiry_date DATE,
    days_until_expiry INT,
    current_quantity DOUBLE,
    projected_shortage_date DATE,
    weekly_consumption_rate DOUBLE,
    weeks_until_stockout DOUBLE,
    details STRING,
    recommended_action STRING,
    email_sent BOOLEAN,
    acknowledged BOOLEAN,
    acknowledged_by STRING,
    acknowledged_at TIMESTAMP,
    created_at TIMESTAMP,
    run_date DATE,
    run_micros STRING
"""

# ``run_micros``, the run's time in microseconds, only tells the stored runs of a day apart.
PARTITION_COLUMNS = ("run_date", "run_micros")
# Files that a task writes at once, and the size of the row groups that it keeps in memory for each.
OPEN_FILES = 64
ROW_GROUP_BYTES = 16 << 20
FINDINGS_COLUMNS = [line.strip().split()[0] for line in FINDINGS_DDL.strip().splitlines() if "run_micros" not in line]

# Column defaults of the catalog table, for rows inserted without them.
FINDINGS_DEFAULTS = {"email_sent": "false", "acknowledged": "false", "created_at": "current_timestamp()"}


def _ddl_with_defaults() -> str:
    lines = []
    for line in FINDINGS_DDL.strip().splitlines():
        name = line.strip().split()[0]
        body = line.strip().rstrip(",")
        lines.append(f"{body} DEFAULT {FINDINGS_DEFAULTS[name]}" if name in FINDINGS_DEFAULTS else body)
    return ",\n    ".join(lines)


def findings_rows(alerts: DataFrame, as_of: Column) -> DataFrame:
    """Alerts in the findings layout with the run columns and the column defaults filled in.

    ``as_of`` may be a literal or a column (one run per distinct value).
    Every alert gets its own ``id``: identical alerts of a run are separate rows.  All ids
    of one call begin alike and are counted up, so that they take little room when stored.
    """
    known = "'" + "', '".join(ALERT_TYPES) + "'"
    checked_type = F.when(F.col("alert_type").isin(*ALERT_TYPES), F.col("alert_type")).otherwise(
        F.raise_error(F.concat(F.lit(f"alert_type must be one of {known}, got: "), F.coalesce(F.col("alert_type"), F.lit("NULL"))))
    )
    return alerts.select(
        F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.monotonically_increasing_id().cast("string")).alias("id"),
        as_of.alias("run_timestamp"),
        checked_type.cast("string").alias("alert_type"),
        *[c for c in ALERT_COLUMNS if c != "alert_type"],
        F.lit(False).alias("email_sent"),
        F.lit(False).alias("acknowledged"),
        F.lit(None).cast("string").alias("acknowledged_by"),
        F.lit(None).cast("timestamp").alias("acknowledged_at"),
        F.current_timestamp().alias("created_at"),
        utc_date(as_of).alias("run_date"),
        F.unix_micros(as_of).cast("string").alias("run_micros"),
    )


def ensure_findings_table(spark: SparkSession, name: str, location: str) -> bool:
    """Create the findings table ``name`` over ``location`` if it does not exist; True when it exists after."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_with_defaults()}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )
    return spark.catalog.tableExists(name)


def check_layout(spark: SparkSession, path: str) -> None:
    """Fail when ``path`` holds runs in another partitioning, as tables written by earlier versions do."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    stored = [run.getPath() for run in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "run_date=*/*")) or []]
    other = [str(run) for run in stored if not run.getName().startswith(("run_micros=", "_", "."))]
    if other:
        raise ValueError(f"the findings at {path} are not partitioned by {', '.join(PARTITION_COLUMNS)}: copy them with convert_findings ({other[0]})")


def convert_findings(spark: SparkSession, old_path: str, path: str) -> None:
    """Copy a findings table that is partitioned by ``run_date`` alone, or otherwise, to ``path`` in the present layout."""
    old = spark.read.option("mergeSchema", True).parquet(old_path)
    columns = [F.col(c).cast("date") if c == "run_date" else F.col(c) for c in FINDINGS_COLUMNS]
    write_findings(old.select(*columns, F.unix_micros("run_timestamp").cast("string").alias("run_micros")), path)


def write_findings(rows: DataFrame, path: str) -> None:
    """Write whole runs; a run that is there already is replaced, all others stay.

    Each task keeps a file open for each of its runs, so that it need not sort (and spill) all rows by run first.
    """
    check_layout(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", ROW_GROUP_BYTES)
    settings, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = settings.get(key)
    settings.set(key, str(max(int(before), OPEN_FILES)))
    try:
        writer.partitionBy(*PARTITION_COLUMNS).parquet(path)
    finally:
        settings.set(key, before)


def save_findings(alerts: DataFrame, path: str, as_of, table: str | None = None) -> int:
    """Save one run's alerts under one run timestamp in one write job; returns the rows saved.

    Saving the same run again replaces it, also when it has no alerts any more.  Runs
    at other times stay, however close they are.  With ``table``, the catalog table over
    ``path`` (:func:`ensure_findings_table`) shows the run as well.  Any failure raises.
    """
    rows = findings_rows(alerts, as_of_column(as_of))
    observed = Observation(unique_name("findings_saved"))
    write_findings(rows.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    saved = int(observed.get["rows"])
    if not saved:  # writing no rows replaces no partition, so an earlier try's is replaced by an empty one
        run = to_utc_datetime(as_of)
        partition = f"{path}/run_date={run.date()}/run_micros={epoch_micros(run)}"
        folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(partition)
        if folder.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).exists(folder):
            none = rows.sparkSession.createDataFrame([], FINDINGS_DDL).drop(*PARTITION_COLUMNS)
            none.write.mode("overwrite").parquet(partition)
    if table:
        rows.sparkSession.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return saved


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """The findings table at ``path`` with its declared schema."""
    check_layout(spark, path)
    return spark.read.schema(FINDINGS_DDL).parquet(path).select(*FINDINGS_COLUMNS)
