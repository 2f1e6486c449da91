"""Read stored input tables by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOCATIONS = "allocated_materials_to_orders"
INVENTORY = "complete_warehouse_inventory"
VISITS = "patient_status_and_treatment_report"
ORDERS = "distribution_order_report"
ENROLLMENT = "enrollment_rate_report"
SHIPPING_TIMELINES = "ip_shipping_timelines_report"
RE_EVALUATIONS = "re_evaluation_report"
SUBMISSIONS = "regulatory_submission_report"
TRIAL_NAMES = "trial_name_requests"

MONITORING_TABLES = (ALLOCATIONS, INVENTORY, VISITS)
EXTRACT_TABLES = (VISITS, INVENTORY, ALLOCATIONS, ORDERS, ENROLLMENT, SHIPPING_TIMELINES)


def read_table(spark: SparkSession, name: str, tables_dir: str | None = None) -> DataFrame:
    """A stored table: ``{tables_dir}/{name}.parquet`` when a folder is given, else the catalog table.

    A missing table is an error, never an empty result.
    """
    if tables_dir is None:
        return spark.table(name)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MonitoringInputs:
    """The three tables the detectors read."""

    allocations: DataFrame
    inventory: DataFrame
    visits: DataFrame


def read_monitoring_inputs(spark: SparkSession, tables_dir: str | None = None) -> MonitoringInputs:
    """Allocations, inventory and visits, read by name."""
    return MonitoringInputs(
        allocations=read_table(spark, ALLOCATIONS, tables_dir),
        inventory=read_table(spark, INVENTORY, tables_dir),
        visits=read_table(spark, VISITS, tables_dir),
    )


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count, column count and column names in stored order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
