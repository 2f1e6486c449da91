"""Small hand-built input tables for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

ALLOCATION_DDL = (
    "material_component_batch string, trial_alias string, material_description string, order_id string, "
    "order_status string, allocated_qty bigint"
)
INVENTORY_DDL = (
    "lot_number string, trial_alias string, warehouse_name string, description string, expiration_date string, "
    "actual_qty double, wh_lpn_number string, package_status string"
)
VISIT_DDL = (
    "trial_alias string, country string, site_number string, patient string, visit_date string, visit_name string, "
    "patient_status string, kits_dispensed bigint, entered_at timestamp"
)

ENTERED = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def allocation(lot, trial="CT-1", order="DO-1", status="Released", material="Capsule", qty=1):
    return (lot, trial, material, order, status, qty)


def inventory(lot, expiry, qty=10.0, trial="CT-1", warehouse="Depot A", material="Capsule", lpn="LPN1"):
    return (lot, trial, warehouse, material, expiry, qty, lpn, "Available")


def visit(trial, patient, day, entered=ENTERED):
    return (trial, "Norway", "SITE-1", patient, day, "Week 1", "Active", 1, entered)


def frames(spark: SparkSession, allocations=(), inventories=(), visits=()) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(list(allocations), ALLOCATION_DDL),
        spark.createDataFrame(list(inventories), INVENTORY_DDL),
        spark.createDataFrame(list(visits), VISIT_DDL),
    )


def write_tables(spark: SparkSession, folder: str, allocations=(), inventories=(), visits=()) -> str:
    """Write the three monitoring tables as ``folder/<name>.parquet``; returns ``folder``."""
    a, i, v = frames(spark, allocations, inventories, visits)
    for name, df in (
        ("allocated_materials_to_orders", a),
        ("complete_warehouse_inventory", i),
        ("patient_status_and_treatment_report", v),
    ):
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
