"""Read CSV extracts: header line, verbatim column names, inferred column types.

Types are chosen in one aggregation pass over the text (no sampling): a
column is BIGINT when every non-null field is an integer, DOUBLE when every
one is a number, BOOLEAN when every one is true or false, else STRING.
Date-like text stays text.  A column with no values at all stays STRING.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Whole-field values read as missing.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "None")

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _cleaned(name: str) -> Column:
    c = F.col(f"`{name}`")
    return F.when(~c.isin(*NULL_TOKENS), c)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: then some line holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


# What a row of gathered lines is: a whole record, or a piece of one that lies in several ranges of its file.
WHOLE, CONTINUED, BEGUN, HEADER_BEGUN = range(4)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record (``file, start, inside, value``) and leave out the header of each file.

    The lines of a range come one after another.  ``inside`` tells whether the range begins
    inside a quoted field.
    """

    def joined(lines: pa.Array, ended: bool) -> tuple[pa.RecordBatch, pa.Array]:
        """The records in ``lines``, and the lines of the last one where it may go on."""
        nonlocal inside, header
        odd = pc.count_substring(lines, '"').to_numpy() % 2
        begins = np.flatnonzero((inside + np.cumsum(odd) - odd) % 2 == 0)
        bounds = np.union1d([0], begins).astype(np.int32)
        pieces = np.full(len(bounds), WHOLE)
        if inside:
            pieces[0] = CONTINUED
        if ended:
            if len(begins) and (inside + odd.sum()) % 2:
                pieces[-1] = HEADER_BEGUN if header and len(bounds) == 1 else BEGUN
            rest = len(lines)
        else:
            rest, bounds, pieces = bounds[-1], bounds[:-1], pieces[:-1]
        texts = pc.binary_join(pa.ListArray.from_arrays(np.append(bounds, rest).astype(np.int32), lines), "\n")
        if len(bounds):
            inside = 0
            if header and pieces[0] == WHOLE:
                texts, pieces = texts[1:], pieces[1:]
            header = False
        columns = [pa.array(np.full(len(pieces), value), kind) for value, kind in zip(at, (pa.int64(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.int32()), texts], names=["file", "start", "piece", "text"]), lines[rest:]

    at, kept, inside, header = None, None, 0, False
    for batch in batches:
        files, starts, insides = (batch.column(name).to_numpy() for name in ("file", "start", "inside"))
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for first, end in zip([0, *cuts], [*cuts, len(files)]):
            if first == end:
                continue
            lines = batch.column("value")[first:end]
            if at == (files[first], starts[first]):
                lines = pa.concat_arrays([kept, lines])
            else:
                if at is not None:
                    yield joined(kept, True)[0]
                at, inside, header = (files[first], starts[first]), int(insides[first]), starts[first] == 0
            records, kept = joined(lines, False)
            yield records
    if at is not None:
        yield joined(kept, True)[0]


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``text``: the records, without headers, of CSV files whose quoted fields may hold line breaks.

    The files are read in ranges by many tasks.  A line begins inside a quoted field where
    the quotes before it are odd in number; that follows from the quotes of the lines
    before it in its range and of all ranges before.  Such a line goes on with the record
    of the line before it.  Each task joins the lines of its own ranges, so only records
    that lie in several ranges are shuffled.  A file that ends inside a quoted field fails.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    # One row per range.
    ranges, of_file = lines.groupBy("file", "start").agg(F.sum(odd).alias("odd")), Window.partitionBy("file")
    before = F.sum("odd").over(of_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    unclosed = F.when(F.sum("odd").over(of_file) % 2 == 1, F.raise_error(F.lit("the file ends inside a quoted field")).cast("int")).otherwise(0)
    ranges = ranges.select("file", "start", (F.coalesce(before, F.lit(0)) % 2 + unclosed).alias("inside"))
    inside = F.coalesce("inside", F.raise_error(F.lit("the file was divided otherwise while it was read")).cast("bigint"))
    # A broadcast join leaves the lines in their order.
    lines = lines.join(F.broadcast(ranges), ["file", "start"], "left").select("file", "start", inside.alias("inside"), "value")
    found = lines.mapInArrow(_gathered, "file bigint, start bigint, piece int, text string")

    begun = F.sum((F.col("piece") != CONTINUED).cast("int")).over(of_file.orderBy("start", "piece"))
    pieces = found.where(F.col("piece") != WHOLE).withColumn("record", begun)
    parts = F.array_sort(F.collect_list(F.struct("start", "piece", "text")))
    divided = pieces.groupBy("file", "record").agg(parts.alias("parts")).where(F.col("parts")[0]["piece"] != HEADER_BEGUN)
    divided = divided.select(F.array_join(F.transform("parts", lambda part: part["text"]), "\n").alias("text"))
    records = found.where(F.col("piece") == WHOLE).select("text").unionByName(divided)
    return records.select(F.regexp_replace("text", "\r$", "").alias("text"))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Every field as text (missing tokens as NULL), columns named from the header verbatim.

    Fields holding commas or quotes are double-quoted with quotes doubled.
    ``multi_line`` allows line breaks inside quoted fields, at the cost of
    reading the text several times; by default the file is searched for them.
    ``path`` may also be a folder of files that each have the header.
    A row with more fields than the header fails the job.
    """
    if multi_line is None:
        multi_line = has_quoted_line_breaks(spark, path)
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    names = spark.read.options(**options).option("header", True).option("multiLine", multi_line).csv(path).columns
    # A row whose fields are not as many as the columns is also kept as it stands in ``whole``.
    columns = [f"field{i}" for i in range(len(names))]
    schema = StructType([StructField(name, StringType()) for name in [*columns, "whole"]])
    options["columnNameOfCorruptRecord"] = "whole"
    if multi_line:
        records = _records(spark, path).where(F.trim("text") != "")
        raw = records.select(F.from_csv("text", schema.simpleString()[len("struct<") : -1].replace(":", " "), options).alias("r")).select("r.*")
    else:
        raw = spark.read.options(**options).option("header", True).option("enforceSchema", True).option("columnPruning", False).schema(schema).csv(path)
    fields = F.size(F.split(F.regexp_replace("whole", '"[^"]*"', ""), ",", -1))
    surplus = F.col("whole").isNotNull() & (fields > len(names))
    problem = F.concat(F.lit(f"a row has more fields than the header, which has {len(names)}: "), F.substring("whole", 1, 200))
    checked = lambda column: F.when(surplus, F.raise_error(problem).cast("string")).otherwise(_cleaned(column))
    return raw.select(*[checked(column).alias(name) for column, name in zip(columns, names)])


def infer_types(text: DataFrame) -> dict[str, str]:
    """Column name -> Spark type name, from one aggregate over all rows."""
    checks = []
    for i, name in enumerate(text.columns):
        v = F.col(f"`{name}`")
        is_int = v.rlike(_INTEGER) & v.try_cast("long").isNotNull()
        checks += [
            F.bool_and(v.isNull() | is_int).alias(f"i{i}"),
            F.bool_and(v.isNull() | v.rlike(_NUMBER)).alias(f"d{i}"),
            F.bool_and(v.isNull() | F.lower(v).isin("true", "false")).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    if not checks:
        return {}
    flags = text.agg(*checks).collect()[0]
    types = {}
    for i, name in enumerate(text.columns):
        if not flags[f"n{i}"]:
            types[name] = "string"
        elif flags[f"i{i}"]:
            types[name] = "bigint"
        elif flags[f"d{i}"]:
            types[name] = "double"
        elif flags[f"b{i}"]:
            types[name] = "boolean"
        else:
            types[name] = "string"
    return types


def read_csv(spark: SparkSession, path: str, schema: dict[str, str] | None = None, multi_line: bool | None = None) -> DataFrame:
    """A CSV extract with typed columns; ``schema`` (name -> type) skips inference."""
    text = read_csv_text(spark, path, multi_line)
    types = schema or infer_types(text)
    cols = []
    for name in text.columns:
        v = F.col(f"`{name}`")
        t = types.get(name, "string")
        cols.append((F.lower(v) == "true" if t == "boolean" else v.cast(t)).alias(name))
    return text.select(*cols)
