"""Run a function over document texts in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows handed on at a time, which bounds the memory that results of long texts need.
ROWS_AT_ONCE = 500


def map_texts(docs: DataFrame, columns: str, make: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """``doc_id`` and the given columns (DDL) for every row of ``docs``, computed from its ``text`` alone.

    ``make`` runs once per task and returns the function that turns a list of texts
    into one array per column.  Null texts arrive as empty ones.
    """
    computed = StructType.fromDDL(columns)
    names = ["doc_id", *computed.names]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *compute(texts)], names=names)

    return docs.select("doc_id", "text").mapInArrow(mapped, StructType([docs.schema["doc_id"], *computed]))
