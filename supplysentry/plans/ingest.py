"""Ingest jobs: table write modes over a stored table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplysentry.session import scratch_path
from supplysentry.sources.ingest import create_database, load_table
from supplysentry.sources.tables import ALLOCATIONS, read_table

WRITE_MODE_STEPS = ("replace", "append", "fail", "replace")


def table_write_modes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Save the allocations as one table four times (replace, append, fail, replace) into an empty database.

    One row per step: the rows the loader reported (-1 for the failed step)
    and the rows in the table after it.
    """
    root = work_dir or scratch_path(spark, "write-modes")
    database = create_database(spark, f"write_modes_{uuid.uuid4().hex[:8]}", f"{root}/db")
    source = read_table(spark, ALLOCATIONS, tables_dir)
    table = f"{database}.alloc_copy"
    steps = []
    for i, mode in enumerate(WRITE_MODE_STEPS, start=1):
        returned = load_table(source, table, mode)
        # Counted right after the step: the next write changes the table.
        steps.append((i, mode, returned, spark.table(table).count()))
    return spark.createDataFrame(steps, "step int, mode string, returned bigint, table_rows bigint")
