"""Load a directory of CSV extracts into catalog tables, one table per file.

The driver only lists file names; each file is parsed and written by a
distributed job.  A failing file is recorded in the manifest and does not
stop the others.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplysentry.session import unique_name

from supplysentry.sources.csv import read_csv

log = logging.getLogger(__name__)

# Table write modes by the name the loader uses.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

MANIFEST_DDL = "file_name string, table_name string, loaded boolean, row_count bigint, error string"


def table_name_for(file_name: str) -> str:
    """Table name of an extract: the file name without ``.csv``, with ``-`` as ``_``."""
    return file_name[: -len(".csv")].replace("-", "_")


def write_table(df: DataFrame, name: str, if_exists: str = "replace") -> int:
    """Write ``df`` as catalog table ``name`` in replace, append or fail mode; returns the rows written.

    A replaced table keeps its rows until all new ones are computed and stored: they
    go to a table of their own first, which only then takes the place of the old one.
    """
    spark = df.sparkSession
    observed = Observation(unique_name("load"))
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if if_exists == "replace" and spark.catalog.tableExists(name):
        staged = unique_name(f"{name}_staged")
        try:
            counted.write.saveAsTable(staged)
            spark.table(staged).write.mode(WRITE_MODES[if_exists]).saveAsTable(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {staged}")
    else:
        counted.write.mode(WRITE_MODES[if_exists]).saveAsTable(name)
    return int(observed.get["rows"])


def load_table(df: DataFrame, name: str, if_exists: str = "replace") -> int:
    """:func:`write_table`, but -1 when the write fails (for example in fail mode when the table exists)."""
    try:
        return write_table(df, name, if_exists)
    except Exception as exc:  # a failed load is reported, not raised
        log.warning("failed to load %s: %s", name, exc)
        return -1


@dataclass(frozen=True)
class ExtractFile:
    name: str
    path: str
    size: int


def list_extracts(spark: SparkSession, directory: str) -> list[ExtractFile]:
    """``*.csv`` files directly in ``directory`` (suffix case-sensitive), in name order.

    A folder of that name counts as one file: the files in it are its parts, each with the
    header, as Spark and other distributed jobs write them.
    Raises when the directory is missing or holds no such file.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise FileNotFoundError(f"extract directory not found: {directory}")
    size = lambda s: s.getLen() if s.isFile() else sum(part.getLen() for part in fs.listStatus(s.getPath()) if not part.getPath().getName().startswith(("_", ".")))
    files = [
        ExtractFile(s.getPath().getName(), s.getPath().toString(), int(size(s)))
        for s in fs.listStatus(path)
        if s.getPath().getName().endswith(".csv")
    ]
    if not files:
        raise FileNotFoundError(f"no .csv files in {directory}")
    return sorted(files, key=lambda f: f.name)


def _load_one(spark: SparkSession, f: ExtractFile, qualified: str, if_exists: str) -> tuple[int, str | None]:
    try:
        return write_table(read_csv(spark, f.path), qualified, if_exists), None
    except Exception as exc:  # a bad file does not stop the rest
        return -1, str(exc)


def load_directory(
    spark: SparkSession, directory: str, database: str | None = None, if_exists: str = "replace", parallel_files: int = 4
) -> DataFrame:
    """Load every extract in ``directory`` into ``database``; one manifest row per file.

    A zero-byte file fails; so does a file whose table name an earlier file
    (in name order) already claims.  Up to ``parallel_files`` files load at
    once, each as its own distributed job.
    """
    outcome: dict[str, tuple] = {}
    todo: list[tuple[ExtractFile, str]] = []
    claimed: set[str] = set()
    for f in list_extracts(spark, directory):
        table = table_name_for(f.name)
        if f.size == 0:
            outcome[f.name] = (f.name, table, False, None, "empty file")
        elif table in claimed:
            outcome[f.name] = (f.name, table, False, None, "table name already taken by another file")
        else:
            claimed.add(table)
            todo.append((f, table))

    def load(item: tuple[ExtractFile, str]) -> tuple:
        f, table = item
        count, error = _load_one(spark, f, f"{database}.{table}" if database else table, if_exists)
        return (f.name, table, count >= 0, count if count >= 0 else None, error)

    with ThreadPoolExecutor(max_workers=max(1, parallel_files)) as pool:
        for row in pool.map(load, todo):
            outcome[row[0]] = row
    return spark.createDataFrame([outcome[name] for name in sorted(outcome)], MANIFEST_DDL)


def load_summary(manifest: DataFrame) -> DataFrame:
    """One row: files seen, loaded, failed, rows loaded and loaded table names in file-name order."""
    return manifest.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(F.col("loaded")).alias("loaded"),
        F.count_if(~F.col("loaded")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("row_count"))), F.lit(0)).cast("long").alias("total_rows"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("loaded"), F.struct("file_name", "table_name")))),
            lambda x: x["table_name"],
        ).alias("tables"),
    )


def table_row_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Row count of every table in ``database``, ordered by table name (one job for all tables)."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = [
        spark.table(f"{database}.{n}" if database else n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create database ``name`` stored at ``location`` if absent; returns the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
