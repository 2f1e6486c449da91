"""Result tables that streaming jobs upsert into, exactly once.

Parquet has no in-place update, so an upsert appends a new version of each
changed key, tagged with the micro-batch id, into that batch's own
partition.  Writing a batch overwrites only its partition, so a batch that
Structured Streaming replays after a failure replaces its earlier output
instead of adding to it.  The current table is the latest version of each
key, dropping keys whose latest version is a deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
DELETED = "_deleted"


class VersionedTable:
    """A keyed result table stored as versions per micro-batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema

    def _exists(self) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def versions(self) -> DataFrame:
        """Every stored version, with its batch id and deletion flag."""
        full = f"{self.schema}, {DELETED} boolean, {BATCH} long"
        if not self._exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def latest(self, before_batch: int | None = None) -> DataFrame:
        """Latest version of each key (deleted ones included), optionally only from batches before ``before_batch``."""
        v = self.versions()
        if before_batch is not None:
            v = v.where(F.col(BATCH) < before_batch)
        values = [c for c in v.columns if c not in self.keys]
        newest = v.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self) -> DataFrame:
        """The table as it stands: latest version of each key that is not deleted."""
        return self.latest().where(~F.col(DELETED)).drop(DELETED, BATCH)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` (keys, values and ``_deleted``) as the versions of ``batch_id``, replacing any earlier attempt."""
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )
