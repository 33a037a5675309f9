"""Incremental upkeep of the stored layers as snapshot files land.

A batch of newly landed files is loaded into the raw table (replayed files add
nothing), and every derived table is rebuilt only for the snapshot dates that
received new documents. Because each date is rebuilt from all of its raw
rows, a late upload that wins its hour replaces the superseded readings in
every table, however late it lands.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.build import city_day_table, refresh_layers
from airshed.plans.layers import Layers, read_or_none
from airshed.schema import PLACE, SCORE_MEASURES
from airshed.sources.landing import landing_log, snapshot_landing
from airshed.sources.raw import raw_snapshot_load
from airshed.sources.scan import read_landed_text, with_lineage

CITY_DAY_KEY = ("measurement_date", *PLACE)


def load_landed(spark: SparkSession, layers: Layers, texts: DataFrame,
                on_error: str = "quarantine", days=None) -> list:
    """Load landed document texts into the raw table; returns the snapshot dates they touch.

    ``days`` names the landing folders the texts come from, which prunes the
    landing log read for their upload times.
    """
    scanned = with_lineage(texts, landing_log(spark, layers.landing, days),
                           load_ts=datetime.now(timezone.utc))
    return raw_snapshot_load(spark, scanned, layers.raw, on_error, layers.quarantine)


def land_and_load(spark: SparkSession, layers: Layers, snapshots: DataFrame,
                  on_error: str = "quarantine") -> list:
    """Land a batch of fetched snapshots, then load the dated folders it wrote into.

    Only folder names (one per landing day) reach the driver. Files of those
    folders that earlier batches landed are read again but not loaded twice.
    """
    manifest = snapshot_landing(spark, snapshots, layers.landing)
    folders = sorted(r.folder for r in manifest.select(
        F.regexp_extract("file_name", r"^(.*)/[^/]+$", 1).alias("folder")).distinct().collect())
    if not folders:
        return []
    days = [f.rsplit("/", 1)[-1] for f in folders]
    texts = read_landed_text(spark, [f"{layers.landing}/{f}" for f in folders])
    return load_landed(spark, layers, texts, on_error, days)


def apply_batch(spark: SparkSession, layers: Layers, snapshots: DataFrame) -> list:
    """Fold one batch of fetched snapshots into every stored table.

    Every snapshot date of the batch's valid files is rebuilt, so a batch
    resumed after a failure between loading and rebuilding still brings its
    dates up to date; for a replay the rebuild gives the same tables. Returns
    the rebuilt dates.
    """
    dates = land_and_load(spark, layers, snapshots)
    if not dates:
        return []
    refresh_layers(spark, layers, dates)
    return dates


def _finished_batches(spark: SparkSession, layers: Layers) -> set:
    log = read_or_none(spark, layers.refresh_log)
    return set() if log is None else {r.batch_id for r in log.select("batch_id").collect()}


def _mark_finished(spark: SparkSession, layers: Layers, batch_id: str, dates: list) -> None:
    row = [(batch_id, [str(d) for d in dates], datetime.now(timezone.utc))]
    (spark.createDataFrame(row, "batch_id string, dates array<string>, finished_at timestamp")
     .write.mode("append").parquet(layers.refresh_log))


def upload_batches(snapshots: DataFrame, bounds: Sequence) -> list[DataFrame]:
    """Split snapshots into consecutive batches by ``uploaded_at`` at the given bounds."""
    edges = [None, *bounds, None]
    batches = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("uploaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("uploaded_at") < F.lit(hi))
        batches.append(snapshots.where(cond))
    return batches


def even_upload_bounds(snapshots: DataFrame, n_batches: int) -> list:
    """``n_batches - 1`` instants splitting the upload time span evenly."""
    span = snapshots.agg(F.min("uploaded_at").alias("lo"), F.max("uploaded_at").alias("hi")).first()
    if span.lo is None or n_batches < 2:
        return []
    step = (span.hi - span.lo) / n_batches
    return [span.lo + step * i for i in range(1, n_batches)]


def incremental_refresh(spark: SparkSession, layers: Layers, batches: Sequence[DataFrame],
                        batch_ids: Sequence[str] | None = None) -> DataFrame:
    """Apply batches in order, skipping batches finished by an earlier run.

    After each batch every table equals a full build over the files delivered
    so far. Returns the stored city-day table.
    """
    ids = list(batch_ids) if batch_ids is not None else [f"batch-{i:05d}" for i in range(len(batches))]
    done = _finished_batches(spark, layers)
    for batch_id, batch in zip(ids, batches):
        if batch_id in done:
            continue
        dates = apply_batch(spark, layers, batch)
        _mark_finished(spark, layers, batch_id, dates)
    return city_day_table(spark, layers)


def city_day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """City-day rows that differ between two states, with the after values.

    ``change`` is ``added``, ``removed`` or ``changed``; unchanged rows are left
    out. Keys compare null-safely.
    """
    values = (*SCORE_MEASURES, "prominent_pollutant", "aqi")
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in (*CITY_DAY_KEY, *values)])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in (*CITY_DAY_KEY, *values)])
    cond = [F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}")) for k in CITY_DAY_KEY]
    joined = b.join(a, cond, "full_outer")
    present_b = F.col("b_measurement_date").isNotNull()
    present_a = F.col("a_measurement_date").isNotNull()
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"b_{v}").eqNullSafe(F.col(f"a_{v}"))
    change = (F.when(~present_b, F.lit("added")).when(~present_a, F.lit("removed"))
              .when(differs, F.lit("changed")))
    keys = [F.when(present_a, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k)
            for k in CITY_DAY_KEY]
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, *[F.col(f"a_{v}").alias(v) for v in values], "change"))


def late_correction_refresh(spark: SparkSession, layers: Layers, snapshots: DataFrame,
                            cutoff) -> DataFrame:
    """Load files uploaded before ``cutoff``, then the rest; report city-day changes.

    The state after the first step is kept as a written table, so the diff
    reads stored files rather than a table being rewritten.
    """
    first, second = upload_batches(snapshots, [cutoff])
    incremental_refresh(spark, layers, [first], ["before-cutoff"])
    kept = f"{layers.root}/consumption/aqi_city_per_day_before_correction"
    city_day_table(spark, layers).write.mode("overwrite").parquet(kept)
    incremental_refresh(spark, layers, [second], ["after-cutoff"])
    return city_day_changes(spark.read.parquet(kept), city_day_table(spark, layers))
