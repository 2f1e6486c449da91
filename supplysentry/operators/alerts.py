"""One run's alerts in the findings layout, and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, iso_date, iso_timestamp, run_id
from supplysentry.functions.messages import expiry_details, shortfall_details
from supplysentry.policy import ALERT_TYPES, CRITICAL, EXPIRY_ALERT, HIGH, MEDIUM, SEVERITIES

# Columns every alert carries in the findings table, in table order.
ALERT_COLUMNS = [
    "alert_type",
    "severity",
    "trial_alias",
    "location",
    "batch_lot",
    "material_description",
    "expiry_date",
    "days_until_expiry",
    "current_quantity",
    "projected_shortage_date",
    "weekly_consumption_rate",
    "weeks_until_stockout",
    "details",
    "recommended_action",
]

# What makes two alerts the same alert across runs; NULLs compare equal.
IDENTITY_COLUMNS = ["alert_type", "trial_alias", "location", "batch_lot", "material_description", "order_id"]


def alerts_union(expiry: DataFrame, shortfall: DataFrame, keep_order_id: bool = False) -> DataFrame:
    """Expiry alerts then shortfall predictions in one layout, duplicates kept.

    Columns a kind does not have are NULL; ``details`` holds the kind's own
    details as JSON with nulls written out.  Extra columns of the inputs
    (for example a run date) are kept when both sides have them.
    ``keep_order_id`` also keeps the expiry alert's ``order_id`` as a column
    (NULL for shortfall predictions), for identity-based comparisons.
    """
    order = [F.col("order_id")] if keep_order_id else []
    no_order = [F.lit(None).cast("string").alias("order_id")] if keep_order_id else []
    shared = [c for c in expiry.columns if c in shortfall.columns and c not in ALERT_COLUMNS and c not in (
        "order_id", "order_status", "total_patients", "visits_per_month")]
    e = expiry.select(
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "batch_lot",
        "material_description",
        "expiry_date",
        "days_until_expiry",
        "current_quantity",
        F.lit(None).cast("date").alias("projected_shortage_date"),
        F.lit(None).cast("double").alias("weekly_consumption_rate"),
        F.lit(None).cast("double").alias("weeks_until_stockout"),
        expiry_details(F.col("order_id"), F.col("order_status")).alias("details"),
        "recommended_action",
        *order,
        *shared,
    )
    s = shortfall.select(
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        F.lit(None).cast("string").alias("batch_lot"),
        "material_description",
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(None).cast("int").alias("days_until_expiry"),
        "current_quantity",
        "projected_shortage_date",
        "weekly_consumption_rate",
        "weeks_until_stockout",
        shortfall_details(F.col("total_patients"), F.col("visits_per_month")).alias("details"),
        "recommended_action",
        *no_order,
        *shared,
    )
    return e.unionByName(s)


def with_order_id(alerts: DataFrame) -> DataFrame:
    """Add ``order_id`` from an alert's details (NULL for shortfall predictions)."""
    return alerts.withColumn(
        "order_id",
        F.when(F.col("alert_type") == EXPIRY_ALERT, F.get_json_object(F.col("details"), "$.order_id")),
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Exactly one row: all alerts and each severity; zeros when there are none."""
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical"),
        F.count_if(F.col("severity") == HIGH).alias("high"),
        F.count_if(F.col("severity") == MEDIUM).alias("medium"),
    )


def bucket_keys(spark: SparkSession) -> DataFrame:
    """The six (alert_type, severity) buckets."""
    rows = [(t, s, i) for i, (t, s) in enumerate((t, s) for t in ALERT_TYPES for s in SEVERITIES)]
    return spark.createDataFrame(rows, "alert_type string, severity string, bucket int")


def alert_buckets(alerts: DataFrame) -> DataFrame:
    """Six rows, one per alert type and severity, with the bucket's action texts.

    ``alerts`` is the bucket's ``recommended_action`` values (duplicates kept,
    sorted); an empty bucket has ``n = 0`` and an empty array.  The array is
    one value per bucket, so its size is the bucket's alert count.
    """
    grouped = alerts.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("recommended_action")).alias("alerts"),
    )
    keys = bucket_keys(alerts.sparkSession)
    # ``grouped`` has at most one row per bucket, six in all.
    joined = keys.join(F.broadcast(grouped), ["alert_type", "severity"], "left")
    return joined.select(
        "alert_type",
        "severity",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("alerts"), F.array().cast("array<string>")).alias("alerts"),
        "bucket",
    )


def alert_bucket_members(alerts: DataFrame) -> DataFrame:
    """``alert_type, severity, n, recommended_action``: one row per alert, with the number of alerts in its bucket.

    Unlike :func:`alert_buckets` it holds no value that grows with a bucket.
    """
    sizes = alerts.groupBy("alert_type", "severity").agg(F.count("*").alias("n"))
    # At most one row for each alert type and severity.
    members = alerts.select("alert_type", "severity", "recommended_action").join(F.broadcast(sizes), ["alert_type", "severity"])
    return members.select("alert_type", "severity", "n", "recommended_action")


def run_header(alerts: DataFrame, as_of) -> DataFrame:
    """One row: run id, ISO run time and the first expiry and stock-out dates of the run."""
    as_of = as_of_column(as_of)
    return alerts.agg(
        F.min("expiry_date").alias("_first_expiry"),
        F.min("projected_shortage_date").alias("_first_shortage"),
    ).select(
        run_id(as_of).alias("run_id"),
        iso_timestamp(as_of).alias("run_timestamp"),
        iso_date(F.col("_first_expiry")).alias("first_expiry"),
        iso_date(F.col("_first_shortage")).alias("first_shortage"),
    )
