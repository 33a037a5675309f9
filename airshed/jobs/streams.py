"""Streaming jobs: snapshots land in upload-time batches while a file stream loads them.

Each job lands the snapshots in several batches (oldest uploads first) and
runs the ingest stream after each one; the stream is stopped and started
again from its checkpoint between batches, as a restart would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import outlook
from airshed.plans.build import read_layer, refresh_layers
from airshed.plans.incremental import even_upload_bounds, upload_batches
from airshed.plans.layers import Layers
from airshed.plans.versions import current_version
from airshed.session import new_work_dir
from airshed.sources import landing, raw
from airshed.sources.tables import read_documents
from airshed.streaming.ingest import run_available


def _stream_batches(spark: SparkSession, data_dir: str, name: str, refresh: bool,
                    n_batches: int) -> Layers:
    snaps = read_documents(spark, data_dir, "snapshot_files")
    layers = Layers(new_work_dir(spark, name))
    checkpoint = f"{layers.root}/_stream_checkpoint"
    for batch in upload_batches(snaps, even_upload_bounds(snaps, n_batches)):
        landing.snapshot_landing(spark, batch, layers.landing)
        run_available(spark, layers, checkpoint, refresh=refresh)
    return layers


def stream_snapshot_ingest(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Raw rows loaded by the file stream from snapshots landed in upload-time batches."""
    layers = _stream_batches(spark, data_dir, "stream_snapshot_ingest", False, n_batches)
    return raw.raw_table(spark, layers.raw)


def stream_city_hourly(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """City-hour table kept current by the file stream as snapshots land in batches."""
    layers = _stream_batches(spark, data_dir, "stream_city_hourly", True, n_batches)
    if current_version(spark, layers) is None:  # no landed file was valid
        refresh_layers(spark, layers)
    return read_layer(spark, layers, "city_hour")


def stream_pollution_alerts(spark: SparkSession, data_dir: str, threshold: float = outlook.ALERT_ABOVE,
                            n_batches: int = 3) -> DataFrame:
    """Alerts for each city's polluted spells, from the city-hour table that the file stream keeps current.

    Alerts follow that table, so a file that corrects an hour also corrects or withdraws the alerts raised from it.
    """
    return outlook.pollution_alerts(stream_city_hourly(spark, data_dir, n_batches), threshold)
