"""Expiry alerts raised as allocation records stream in against the inventory extract.

The inventory side is dated and cut to the horizon once, written to the
job's folder, and read back as the static side of a stream-static join, so
micro-batches do not re-parse the extract.  Alerts go to a Parquet file
sink, whose commit log makes the append exactly once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplysentry.functions.dates import as_of_column, to_utc_datetime
from supplysentry.operators import expiry as ex
from supplysentry.policy import DEFAULT_POLICY, Policy


def committed(spark: SparkSession, path: str) -> bool:
    """True when a batch write to ``path`` finished (its success marker exists)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stored_once(spark: SparkSession, df: DataFrame, folder: str, name: str, version: str = "v") -> DataFrame:
    """``df`` written once under ``folder`` as ``name-<version>-<id>`` and read back; a later start reuses a finished copy.

    A copy whose write was cut off is left alone and a new one is written,
    so nothing is ever deleted.  A finished copy of another ``version`` is an error.
    """
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(base):
        copies = sorted(s.getPath().toString() for s in fs.listStatus(base) if s.getPath().getName().startswith(f"{name}-"))
        for copy in copies:
            if committed(spark, copy):
                if not copy.rsplit("/", 1)[-1].startswith(f"{name}-{version}-"):
                    raise ValueError(f"{folder} belongs to a stream with another run time: {copy}")
                return spark.read.parquet(copy)
    target = f"{folder.rstrip('/')}/{name}-{version}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def expiring_lots_table(spark: SparkSession, inventory: DataFrame, folder: str, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Inventory rows that can alert at ``as_of``, stored once under ``folder`` and read back."""
    lots = ex.expiring_inventory(inventory, as_of_column(as_of), policy)
    columns = ["lot_number", "warehouse_name", "expiration_date", "actual_qty", "expiry_date", "days_until_expiry"]
    return stored_once(spark, lots.select(*columns), folder, "expiring_inventory", to_utc_datetime(as_of).strftime("%Y%m%dT%H%M%S"))


def run_expiry_stream(
    spark: SparkSession,
    allocations: DataFrame,
    inventory: DataFrame,
    root: str,
    as_of,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process every available allocation record and return the alerts sink.

    ``allocations`` is a streaming DataFrame; the query runs until the
    available input is consumed and can be started again on the same
    ``root`` to continue where it stopped.
    """
    lots = expiring_lots_table(spark, inventory, f"{root}/static", as_of, policy)
    pairs = ex.allocated_lots(ex.open_orders(allocations, policy), lots)
    alerts = ex.score_expiry(pairs, policy).select(*ex.EXPIRY_ALERT_COLUMNS)
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")
