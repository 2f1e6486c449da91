"""Visit streams: per-trial demand, per-month counts and shortfall predictions kept current.

Exact distinct counts stream in two parts.  The state store remembers each
(trial, patient) and (trial, month) already seen (``dropDuplicates``; no
watermark, since late rows must count), so only first sightings come out of
it; every visit row also passes through unchanged.  ``foreachBatch`` then
turns a micro-batch into per-key deltas -- visits, new patients, new months
-- adds them to the previous version of each touched key and writes the new
versions to a :class:`VersionedTable`.  Batch replays rewrite the same
versions, so a stop and restart never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.functions.dates import as_of_column, lookback_cutoff
from supplysentry.functions.measures import safe_ratio
from supplysentry.operators import shortfall as sf
from supplysentry.policy import DEFAULT_POLICY, Policy
from supplysentry.streaming.expiry import stored_once
from supplysentry.streaming.results import DELETED, VersionedTable

VISIT, PATIENT, MONTH = "V", "P", "M"


def table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None, bytes_per_batch: int = 8 << 30) -> DataFrame:
    """The Parquet files of a table as a stream.

    ``path`` is a folder of part files or a single file.  A micro-batch takes about
    ``bytes_per_batch``, or ``files_per_batch`` files where that is given.
    """
    size = {"maxBytesPerTrigger": bytes_per_batch} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    # Streams take a plain path for a folder; only a pattern, here one for the exact name, may also name a file.
    return spark.readStream.schema(schema).options(**size).parquet(f"{path[:-1]}[{path[-1]}]")


def _events(dated: DataFrame, group_cols: list[str], distinct: dict[str, str]) -> DataFrame:
    visits = dated.select(*group_cols, F.lit(VISIT).alias("kind"), F.lit(None).cast("string").alias("key"))
    firsts = None
    for kind, column in distinct.items():
        part = dated.where(F.col(column).isNotNull()).select(*group_cols, F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key"))
        firsts = part if firsts is None else firsts.unionByName(part)
    firsts = firsts.dropDuplicates([*group_cols, "kind", "key"])
    return visits.unionByName(firsts)


def _deltas(batch: DataFrame, group_cols: list[str], kinds: dict[str, str]) -> DataFrame:
    return batch.groupBy(*group_cols).agg(*[F.count_if(F.col("kind") == k).alias(f"d_{name}") for k, name in kinds.items()])


def _accumulate(table: VersionedTable, deltas: DataFrame, group_cols: list[str], names: list[str], batch_id: int) -> DataFrame:
    prev = table.latest(before_batch=batch_id).select(*[F.col(c).alias(f"_p_{c}") for c in group_cols], *[F.col(n).alias(f"_p_{n}") for n in names])
    cond = None
    for c in group_cols:
        term = deltas[c].eqNullSafe(prev[f"_p_{c}"])
        cond = term if cond is None else cond & term
    joined = deltas.join(prev, cond, "left")
    return joined.select(*group_cols, *[(F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.col(f"d_{n}")).cast("long").alias(n) for n in names])


CONSUMPTION_SCHEMA = "trial_alias string, total_patients long, total_visits long, active_months long, visits_per_month double"


def consumption_events(visits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visit-window events for per-trial demand: every visit, first (trial, patient) and first (trial, month)."""
    cutoff = lookback_cutoff(as_of_column(as_of), policy.lookback_months)
    dated = sf.with_visit_month(visits).where(F.col("visit_day") >= cutoff)
    return _events(dated, ["trial_alias"], {PATIENT: "patient", MONTH: "month_key"})


def upsert_consumption(table: VersionedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add one micro-batch of consumption events to the per-trial table; returns the new versions written."""
    deltas = _deltas(batch, ["trial_alias"], {VISIT: "total_visits", PATIENT: "total_patients", MONTH: "active_months"})
    rows = _accumulate(table, deltas, ["trial_alias"], ["total_visits", "total_patients", "active_months"], batch_id)
    rows = rows.select(
        "trial_alias",
        "total_patients",
        "total_visits",
        "active_months",
        safe_ratio(F.col("total_visits"), F.col("active_months")).alias("visits_per_month"),
        F.lit(False).alias(DELETED),
    )
    table.write(rows, batch_id)
    return rows


MONTHLY_SCHEMA = "trial_alias string, month string, visits long, patients long"


def monthly_events(visits: DataFrame) -> DataFrame:
    """Events for per-(trial, month) counts over the whole history: every dated visit and first (trial, month, patient)."""
    dated = sf.with_visit_month(visits).where(F.col("visit_day").isNotNull()).withColumnRenamed("month_key", "month")
    return _events(dated, ["trial_alias", "month"], {PATIENT: "patient"})


def upsert_monthly(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch of monthly events to the per-(trial, month) table."""
    deltas = _deltas(batch, ["trial_alias", "month"], {VISIT: "visits", PATIENT: "patients"})
    rows = _accumulate(table, deltas, ["trial_alias", "month"], ["visits", "patients"], batch_id)
    table.write(rows.withColumn(DELETED, F.lit(False)), batch_id)


PREDICTION_SCHEMA = (
    "trial_alias string, location string, material_description string, alert_type string, severity string, "
    "current_quantity double, weekly_consumption_rate double, weeks_until_stockout double, "
    "projected_shortage_date date, total_patients long, visits_per_month double, recommended_action string"
)
PREDICTION_KEYS = ["trial_alias", "location", "material_description"]


def prediction_versions(stock: DataFrame, demand: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """New versions of every stock group of the trials in ``demand``: the prediction, or a deletion when it no longer alerts.

    ``demand`` carries per-trial ``total_patients``, ``visits_per_month``
    (NULL for no visits) and is turned into weekly rates here.
    """
    as_of = as_of_column(as_of)
    rates = sf.with_weekly_rate(demand, policy)
    touched = stock.join(
        rates.select(F.col("trial_alias").alias("_t"), "total_patients", "visits_per_month", "weekly_consumption_rate"),
        stock["trial_alias"].eqNullSafe(F.col("_t")),
        "inner",
    ).drop("_t")
    covered = sf.with_weeks_until_stockout(touched.withColumn("total_stock", F.col("total_stock").cast("double")), policy)
    scored = sf.score_shortfall(covered, as_of, policy)
    alerting = F.col("weeks_until_stockout") < F.lit(float(policy.stockout_horizon_weeks))
    return scored.select(*PREDICTION_KEYS, *[c for c in sf.SHORTFALL_COLUMNS if c not in PREDICTION_KEYS], (~F.coalesce(alerting, F.lit(False))).alias(DELETED))


def _run(events: DataFrame, root: str, handler) -> None:
    query = (
        events.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_consumption_stream(spark: SparkSession, visits: DataFrame, root: str, as_of, policy: Policy = DEFAULT_POLICY) -> VersionedTable:
    """Process every available visit record into the per-trial demand table under ``root``."""
    table = VersionedTable(spark, f"{root}/consumption", ["trial_alias"], CONSUMPTION_SCHEMA)
    _run(consumption_events(visits, as_of, policy), root, lambda batch, batch_id: upsert_consumption(table, batch, batch_id))
    return table


def run_monthly_stream(spark: SparkSession, visits: DataFrame, root: str) -> VersionedTable:
    """Process every available visit record into the per-(trial, month) table under ``root``."""
    table = VersionedTable(spark, f"{root}/monthly", ["trial_alias", "month"], MONTHLY_SCHEMA)
    _run(monthly_events(visits), root, lambda batch, batch_id: upsert_monthly(table, batch, batch_id))
    return table


def run_shortfall_stream(
    spark: SparkSession, visits: DataFrame, inventory: DataFrame, root: str, as_of, policy: Policy = DEFAULT_POLICY
) -> VersionedTable:
    """Keep shortfall predictions current as visits arrive; returns the prediction table under ``root``.

    Stock is aggregated once and stored.  Before any visit every group
    carries the default rate; each micro-batch re-predicts only the groups
    of trials whose demand changed, writing deletions for groups that no
    longer alert.
    """
    stock = stored_once(spark, sf.in_stock(sf.stock_on_hand(inventory)), f"{root}/static", "stock")
    demand = VersionedTable(spark, f"{root}/consumption", ["trial_alias"], CONSUMPTION_SCHEMA)
    predictions = VersionedTable(spark, f"{root}/predictions", PREDICTION_KEYS, PREDICTION_SCHEMA)
    no_visits = stock.select("trial_alias").distinct().select(
        "trial_alias", F.lit(None).cast("long").alias("total_patients"), F.lit(None).cast("double").alias("visits_per_month")
    )
    predictions.write(prediction_versions(stock, no_visits, as_of, policy), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_consumption(demand, batch, batch_id)
        changed = demand.versions().where(F.col("_batch") == batch_id)
        predictions.write(prediction_versions(stock, changed, as_of, policy), batch_id)

    _run(consumption_events(visits, as_of, policy), root, handle)
    return predictions
