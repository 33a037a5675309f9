"""Continuous ingestion of landed snapshot files.

The file stream lists new files under the landing root (oldest modification
first, with no age limit, so uploads weeks or years late still load) and
records each listed file in its checkpoint. Each micro-batch is loaded with
``foreachBatch``: invalid files go to the quarantine table and valid ones are
appended to the raw table unless already loaded, so a micro-batch replayed
after a failure or restart adds nothing. With ``refresh`` the batch also
rebuilds every derived table for the snapshot dates it touched, which replaces
superseded readings in the city-hour and city-day tables.

No watermark is used: a later file for an hour must replace the earlier one
however late it lands, and deduplicating with a watermark would keep the first
arrival instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.plans.build import refresh_layers
from airshed.plans.incremental import load_landed
from airshed.plans.layers import Layers
from airshed.sources.landing import landed_relative_path, landing_day
from airshed.sources.scan import stream_landed_text

DEFAULT_TRIGGER = {"processingTime": "30 minutes"}
# Files per micro-batch; a backfill of many files is loaded in bounded steps.
DEFAULT_MAX_FILES = 10_000


def _batch_loader(spark: SparkSession, layers: Layers, refresh: bool):
    def load(batch: DataFrame, epoch_id: int) -> None:
        # The landing days of this micro-batch (at most one per landed folder)
        # prune the landing log, so its upload times stay a small broadcast
        # however long the history grows.
        days = [r.day for r in batch.select(
            landing_day(landed_relative_path(F.col("file_path"))).alias("day")).distinct().collect()]
        dates = load_landed(spark, layers, batch, days=days)
        # Every date the micro-batch touches is rebuilt, also when its rows were
        # appended by an earlier attempt of the same micro-batch.
        if refresh and dates:
            refresh_layers(spark, layers, dates)

    return load


def start_snapshot_ingest(spark: SparkSession, layers: Layers, checkpoint: str,
                          trigger: dict | None = None, refresh: bool = False,
                          max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Start the ingest stream from ``layers.landing`` into ``layers.raw``.

    ``trigger`` defaults to every 30 minutes; pass ``{"availableNow": True}``
    to load everything landed so far and stop. ``refresh`` keeps the derived
    tables current as well.
    """
    stream = stream_landed_text(spark, layers.landing, max_files_per_trigger=max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(_batch_loader(spark, layers, refresh))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def run_available(spark: SparkSession, layers: Layers, checkpoint: str, refresh: bool = False,
                  max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Process every file landed so far, then stop (one restartable run)."""
    query = start_snapshot_ingest(spark, layers, checkpoint, {"availableNow": True}, refresh,
                                  max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
