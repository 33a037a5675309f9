"""Jobs over fetched JSON snapshots (``snapshot_files``), one per query.

Jobs that go through files first land every snapshot under a fresh folder in
``spark.checkpoint.dir`` (``<run>/landing``), load the raw table in quarantine
mode and store the derived layers below the same run folder; they return
DataFrames over those stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.common import stored_result
from airshed.operators import dedup, flatten, quality
from airshed.plans.build import city_day_table, read_layer, refresh_layers
from airshed.plans.incremental import (
    even_upload_bounds, incremental_refresh as run_incremental, land_and_load,
    late_correction_refresh as run_late_correction, upload_batches,
)
from airshed.plans.layers import Layers
from airshed.session import few_documents_at_once, new_work_dir
from airshed.sources import landing, raw, scan
from airshed.sources.tables import read_documents, read_table

RAW_OUTPUT = raw.RAW_COLUMNS
TYPED_COLUMNS = ("id", "idx_record_ts", "position", "country", "state", "city", "station",
                 "latitude", "longitude", "pollutant_id", "pollutant_max", "pollutant_min",
                 "pollutant_avg", "_stg_file_name", "_stg_file_load_ts", "_stg_file_md5")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "snapshot_files")


@dataclass
class LoadedRun:
    """Snapshots landed and loaded (quarantine mode) into one run folder."""

    spark: SparkSession
    layers: Layers

    def raw(self, with_body: bool = False) -> DataFrame:
        return raw.raw_table(self.spark, self.layers.raw, with_body)

    def documents(self) -> DataFrame:
        """Winning raw rows with their document text."""
        return dedup.winning_documents(self.raw(with_body=True))


def loaded_run(spark: SparkSession, data_dir: str, name: str) -> LoadedRun:
    """Land and load every snapshot of ``data_dir`` into a fresh run folder."""
    layers = Layers(new_work_dir(spark, name))
    land_and_load(spark, layers, _snapshots(spark, data_dir))
    return LoadedRun(spark, layers)


def landing_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing folder and file names of each fetch, from its Indian fetch time."""
    return landing.landing_file_names(read_table(spark, data_dir, "snapshot_files"))


def snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fetched document as one gzip file; describe each file written."""
    root = f"{new_work_dir(spark, 'snapshot_landing')}/landing"
    return landing.snapshot_landing(spark, _snapshots(spark, data_dir), root)


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with path, size and modification time."""
    root = f"{new_work_dir(spark, 'snapshot_file_inventory')}/landing"
    landing.snapshot_landing(spark, _snapshots(spark, data_dir), root)
    return landing.snapshot_file_inventory(spark, root)


def snapshot_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents read whole and parsed, with name, upload time, digest and load time."""
    root = f"{new_work_dir(spark, 'snapshot_json_scan')}/landing"
    landing.snapshot_landing(spark, _snapshots(spark, data_dir), root)
    return scan.snapshot_json_scan(spark, root)


def snapshot_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot time, declared total, version and record count of each fetched document."""
    with few_documents_at_once(spark):
        return stored_result(raw.snapshot_header(_snapshots(spark, data_dir)), "snapshot_header")


def valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched documents that carry a snapshot time."""
    return raw.valid_snapshots(snapshot_header(spark, data_dir))


def raw_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows after loading every landed file in quarantine mode.

    An aborting load (the loader's default) fails on these inputs, which hold
    invalid files; ``airshed.sources.raw.raw_snapshot_load`` offers both modes.
    """
    return loaded_run(spark, data_dir, "raw_snapshot_load").raw()


def raw_load_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable 64-bit id of every loaded document."""
    return loaded_run(spark, data_dir, "raw_load_ids").raw().select(
        "_stg_file_name", "_stg_file_md5", "id")


def raw_snapshot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents in the raw table."""
    return loaded_run(spark, data_dir, "raw_snapshot_count").raw().agg(
        F.count(F.lit(1)).alias("n_documents"))


def bad_snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files the raw table rejects, with the reason."""
    run = loaded_run(spark, data_dir, "bad_snapshot_quarantine")
    return spark.read.parquet(run.layers.quarantine).select("run_id", "file_name", "uploaded_at",
                                                            "reason")


def record_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded documents whose declared total differs from their record count."""
    run = loaded_run(spark, data_dir, "record_total_mismatch")
    return quality.record_total_mismatch(run.raw(with_body=True))


def file_rank_audit(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Files of each snapshot time ranked newest first, latest times first."""
    return dedup.file_rank_audit(loaded_run(spark, data_dir, "file_rank_audit").raw(), n)


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning file of each snapshot time."""
    return dedup.latest_snapshot_files(loaded_run(spark, data_dir, "latest_snapshot_files").raw())


def superseded_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that lost to a newer file of their snapshot time, with the winner."""
    return dedup.superseded_file_report(loaded_run(spark, data_dir, "superseded_file_report").raw())


def dropped_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that losing files had but the winning file lacks."""
    run = loaded_run(spark, data_dir, "dropped_station_report")
    return quality.dropped_station_report(run.raw(with_body=True))


def flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record element of each winning document."""
    return flatten.flattened_records(loaded_run(spark, data_dir, "flattened_records").documents())


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed record fields of winning documents with their file lineage."""
    docs = loaded_run(spark, data_dir, "typed_readings").documents()
    return flatten.typed_readings(docs).select(*TYPED_COLUMNS)


def built_layers(spark: SparkSession, data_dir: str, name: str, through: str) -> Layers:
    """Land and load every snapshot, then build the stored tables up to ``through``."""
    run = loaded_run(spark, data_dir, name)
    refresh_layers(spark, run.layers, None, through)
    return run.layers


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and store the cleaned long table; return its rows."""
    return read_layer(spark, built_layers(spark, data_dir, "cleaned_readings", "cleaned"), "cleaned")


def transformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and store the wide station-hour table; return its rows."""
    layers = built_layers(spark, data_dir, "transformed_readings", "transformed")
    return read_layer(spark, layers, "transformed")


def snapshot_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, stations, cities and files seen per snapshot time."""
    layers = built_layers(spark, data_dir, "snapshot_station_counts", "cleaned")
    cleaned = read_layer(spark, layers, "cleaned")
    return quality.snapshot_station_counts(cleaned, raw.raw_table(spark, layers.raw))


def full_refresh_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and build every layer; returns the stored city-day table."""
    layers = built_layers(spark, data_dir, "full_refresh_build", "all")
    return city_day_table(spark, layers)


def incremental_refresh(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Deliver the snapshots in upload-time batches, then replay one batch.

    Each batch folds its new and corrected snapshot dates into every table;
    the replayed batch loads nothing and changes nothing.
    """
    snaps = _snapshots(spark, data_dir)
    layers = Layers(new_work_dir(spark, "incremental_refresh"))
    batches = upload_batches(snaps, even_upload_bounds(snaps, n_batches))
    ids = [f"upload-batch-{i}" for i in range(len(batches))]
    run_incremental(spark, layers, batches + [batches[len(batches) // 2]], ids + ["replay"])
    return city_day_table(spark, layers)


def late_correction_refresh(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """City-day rows changed by the uploads after ``cutoff`` (default: mid upload span)."""
    snaps = _snapshots(spark, data_dir)
    if cutoff is None:
        bounds = even_upload_bounds(snaps, 2)
        cutoff = bounds[0] if bounds else None
    layers = Layers(new_work_dir(spark, "late_correction_refresh"))
    return run_late_correction(spark, layers, snaps, cutoff)
