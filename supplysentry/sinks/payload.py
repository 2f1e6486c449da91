"""The run's payload document: a JSON object for the notification system.

Shape::

    {"run_id", "run_timestamp",
     "summary": {"total_alerts", "critical", "high", "medium"},
     "expiry_alerts": {"critical": [E], "high": [E], "medium": [E]},
     "shortfall_predictions": {"critical": [S], "high": [S], "medium": [S]}}

E and S carry only their own columns, with ``details`` nested; keys that
apply but have no value are ``null``.

The document grows with the alerts, so it is never assembled in one task or
on the driver.  Spark renders it as ordered text fragments -- a header,
array separators and one line per distinct element text (copies of an
identical alert are packed a bounded number per line) -- and a global sort
writes them as part files in order.  The document is the output folder
named ``{prefix}{yyyyMMdd_HHmmss}.json``; its part files, concatenated in
name order, form exactly one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, iso_date, iso_timestamp, run_id, to_utc_datetime
from supplysentry.operators.alerts import alert_summary
from supplysentry.policy import ALERT_TYPES, EXPIRY_ALERT, SEVERITIES, SHORTFALL_PREDICTION

# Copies of one identical alert written per line.
COPIES_PER_LINE = 1000

_SECTION_KEYS = {EXPIRY_ALERT: "expiry_alerts", SHORTFALL_PREDICTION: "shortfall_predictions"}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def _element(alerts: DataFrame) -> Column:
    e = F.struct(
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "batch_lot",
        "material_description",
        iso_date(F.col("expiry_date")).alias("expiry_date"),
        "days_until_expiry",
        "current_quantity",
        F.from_json("details", "order_id string, order_status string").alias("details"),
        "recommended_action",
    )
    s = F.struct(
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "material_description",
        "current_quantity",
        "weekly_consumption_rate",
        "weeks_until_stockout",
        iso_date(F.col("projected_shortage_date")).alias("projected_shortage_date"),
        F.from_json("details", "total_patients bigint, visits_per_month double").alias("details"),
        "recommended_action",
    )
    return F.when(F.col("alert_type") == EXPIRY_ALERT, F.to_json(e, _KEEP_NULLS)).otherwise(F.to_json(s, _KEEP_NULLS))


def _bucket_section() -> Column:
    # Bucket b (0..5) is written in section 2b+1; sections 0, 2, .., 12 are structure.
    cases = None
    for i, (t, s) in enumerate((t, s) for t in ALERT_TYPES for s in SEVERITIES):
        cond = (F.col("alert_type") == t) & (F.col("severity") == s)
        cases = F.when(cond, F.lit(2 * i + 1)) if cases is None else cases.when(cond, F.lit(2 * i + 1))
    return cases


def _structure_text() -> dict[int, str]:
    texts = {}
    buckets = [(t, s) for t in ALERT_TYPES for s in SEVERITIES]
    for i, (t, s) in enumerate(buckets):
        if i == 0:
            continue
        prev_t = buckets[i - 1][0]
        opener = f'"{s.lower()}":['
        texts[2 * i] = f"],{opener}" if prev_t == t else f']}},"{_SECTION_KEYS[t]}":{{{opener}'
    texts[2 * len(buckets)] = "]}}"
    return texts


def payload_lines(alerts: DataFrame, as_of) -> DataFrame:
    """The document as ``(section, element, chunk, line)`` rows; sorted, their lines form the payload."""
    as_of = as_of_column(as_of)
    spark = alerts.sparkSession
    summary = alert_summary(alerts)
    first_type, first_sev = ALERT_TYPES[0], SEVERITIES[0]
    header = summary.select(
        F.lit(0).alias("section"),
        F.lit("").alias("element"),
        F.lit(0).cast("long").alias("chunk"),
        F.concat(
            F.lit('{"run_id":'),
            F.lit('"'),
            run_id(as_of),
            F.lit('","run_timestamp":"'),
            iso_timestamp(as_of),
            F.lit('","summary":'),
            F.to_json(F.struct("total_alerts", "critical", "high", "medium")),
            F.lit(f',"{_SECTION_KEYS[first_type]}":{{"{first_sev.lower()}":['),
        ).alias("line"),
    )
    structure = spark.createDataFrame(
        [(k, "", 0, v) for k, v in sorted(_structure_text().items())], "section int, element string, chunk long, line string"
    )
    distinct = alerts.select(_bucket_section().alias("section"), _element(alerts).alias("element")).groupBy("section", "element").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # The smallest element text of each bucket opens its array without a comma; at most six rows.
    firsts = distinct.groupBy("section").agg(F.min("element").alias("_first"))
    chunked = distinct.join(F.broadcast(firsts), "section").select(
        "section",
        "element",
        "copies",
        (F.col("element") == F.col("_first")).alias("_is_first"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / COPIES_PER_LINE).cast("long"))).alias("chunk"),
    )
    in_chunk = F.least(F.lit(COPIES_PER_LINE).cast("long"), F.col("copies") - F.col("chunk") * COPIES_PER_LINE)
    body = F.array_join(F.array_repeat(F.col("element"), in_chunk.cast("int")), ",")
    lead = F.when(F.col("_is_first") & (F.col("chunk") == 0), F.lit("")).otherwise(F.lit(","))
    elements = chunked.select("section", "element", "chunk", F.concat(lead, body).alias("line"))
    return header.unionByName(structure).unionByName(elements)


def payload_file_name(as_of, prefix: str = "alert_output_") -> str:
    """File name of a run's payload: prefix, yyyyMMdd_HHmmss of the run instant, ``.json``."""
    return f"{prefix}{to_utc_datetime(as_of).strftime('%Y%m%d_%H%M%S')}.json"


def write_payload(alerts: DataFrame, out_dir: str, as_of, prefix: str = "alert_output_") -> str:
    """Write the run's payload under ``out_dir``, in place of an earlier one of the same run, and return its path."""
    path = f"{out_dir.rstrip('/')}/{payload_file_name(as_of, prefix)}"
    lines = payload_lines(alerts, as_of)
    lines.orderBy("section", "element", "chunk").select("line").write.mode("overwrite").text(path)
    return path


def read_payload_summary(spark: SparkSession, path: str, with_severities: bool = False) -> DataFrame:
    """One row per payload: file name, run id, summary total and the elements of each alert type.

    Parsed from the written text: the header line carries the run id and
    summary; every element line is a comma-joined run of element objects.
    """
    lines = spark.read.text(path)
    value = F.col("value")
    is_header = value.startswith('{"run_id"')
    header = F.from_json(
        F.concat(value, F.lit("]}}")),
        "run_id string, summary struct<total_alerts bigint, critical bigint, high bigint, medium bigint>",
    )
    is_element = value.startswith("{") | value.startswith(",{")
    parsed = F.from_json(F.concat(F.lit("["), F.regexp_replace(value, "^,", ""), F.lit("]")), "array<struct<alert_type string>>")

    def of_type(t: str) -> Column:
        return F.when(is_element & ~is_header, F.size(F.filter(parsed, lambda x: x["alert_type"] == t)))

    name = path.rstrip("/").rsplit("/", 1)[-1]
    severities = [s.lower() for s in SEVERITIES] if with_severities else []
    return lines.agg(
        F.max(F.when(is_header, header["run_id"])).alias("run_id"),
        F.max(F.when(is_header, header["summary"]["total_alerts"])).alias("total_alerts"),
        *[F.max(F.when(is_header, header["summary"][s])).alias(s) for s in severities],
        F.coalesce(F.sum(of_type(EXPIRY_ALERT)), F.lit(0)).cast("long").alias("expiry_count"),
        F.coalesce(F.sum(of_type(SHORTFALL_PREDICTION)), F.lit(0)).cast("long").alias("shortfall_count"),
    ).select(F.lit(name).alias("file_name"), "run_id", "total_alerts", *severities, "expiry_count", "shortfall_count")
