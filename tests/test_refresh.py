"""Incremental, late-correction and streaming upkeep equal a full build."""

import pytest
from pyspark.sql import functions as F

from airshed.plans.build import city_day_table, read_layer, refresh_layers
from airshed.plans.incremental import (
    apply_batch, city_day_changes, even_upload_bounds, incremental_refresh, land_and_load,
    late_correction_refresh, upload_batches,
)
from airshed.plans.layers import Layers
from airshed.sources.raw import raw_table
from airshed.streaming.ingest import run_available
from airshed.sources.landing import snapshot_landing
from tests.helpers import diff_message, rows_of

TABLES = ("cleaned", "transformed", "date_dim", "location_dim", "fact", "city_hour", "city_day")
LOAD_TIMES = ("_copy_data_ts",)


def table_rows(spark, layers, name):
    df = read_layer(spark, layers, name)
    return rows_of(df.drop(*[c for c in LOAD_TIMES if c in df.columns]))


def assert_same_tables(spark, a, b):
    for name in TABLES:
        got, want = table_rows(spark, a, name), table_rows(spark, b, name)
        assert got == want, f"{name}: {diff_message(got, want)}"


@pytest.fixture(scope="module")
def snaps(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/snapshot_files.parquet")


@pytest.fixture(scope="module")
def full(spark, snaps, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("full")))
    land_and_load(spark, layers, snaps)
    refresh_layers(spark, layers)
    return layers


def test_incremental_equals_full_after_every_batch(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("inc")))
    batches = upload_batches(snaps, even_upload_bounds(snaps, 3))
    for i, batch in enumerate(batches):
        apply_batch(spark, layers, batch)
        so_far = Layers(str(tmp_path_factory.mktemp(f"full{i}")))
        delivered = snaps.where(F.col("uploaded_at") < F.lit(batches and
                                                               even_upload_bounds(snaps, 3)[i])) \
            if i < len(batches) - 1 else snaps
        land_and_load(spark, so_far, delivered)
        refresh_layers(spark, so_far)
        assert_same_tables(spark, layers, so_far)
    assert_same_tables(spark, layers, full)
    before = table_rows(spark, layers, "city_day")
    raw_before = spark.read.parquet(layers.raw).count()
    apply_batch(spark, layers, batches[1])
    assert table_rows(spark, layers, "city_day") == before
    assert spark.read.parquet(layers.raw).count() == raw_before
    assert spark.read.parquet(layers.raw).count() == spark.read.parquet(full.raw).count()


def test_resume_skips_finished_batches(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("resume")))
    batches = upload_batches(snaps, even_upload_bounds(snaps, 2))
    incremental_refresh(spark, layers, batches[:1], ["b0"])
    incremental_refresh(spark, layers, batches, ["b0", "b1"])
    log = spark.read.parquet(layers.refresh_log).collect()
    assert sorted(r.batch_id for r in log) == ["b0", "b1"]
    assert_same_tables(spark, layers, full)


def test_late_correction_reports_changes_and_converges(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("late")))
    cutoff = even_upload_bounds(snaps, 2)[0]
    changes = late_correction_refresh(spark, layers, snaps, cutoff).collect()
    assert_same_tables(spark, layers, full)
    assert all(r.change in ("added", "removed", "changed") for r in changes)
    kept = spark.read.parquet(f"{layers.root}/consumption/aqi_city_per_day_before_correction")
    after = city_day_table(spark, layers)
    recomputed = rows_of(city_day_changes(kept, after))
    assert rows_of(spark.createDataFrame(changes)) == recomputed if changes else not recomputed


def test_city_day_changes_labels(spark):
    cols = ("measurement_date date, country string, state string, city string, pm25_avg long, "
            "pm10_avg long, so2_avg long, no2_avg long, nh3_avg long, co_avg long, o3_avg long, "
            "prominent_pollutant string, aqi long")
    import datetime as dt
    d = dt.date(2024, 1, 1)
    before = spark.createDataFrame([(d, "India", "S", "A", 1, 1, 1, 1, 1, 1, 1, "PM25", 1),
                                    (d, "India", "S", "B", 1, 1, 1, 1, 1, 1, 1, "PM25", 1),
                                    (d, "India", None, "C", 1, 1, 1, 1, 1, 1, 1, "PM25", 1)], cols)
    after = spark.createDataFrame([(d, "India", "S", "A", 2, 1, 1, 1, 1, 1, 1, "PM25", 2),
                                   (d, "India", "S", "D", 1, 1, 1, 1, 1, 1, 1, "PM25", 1),
                                   (d, "India", None, "C", 1, 1, 1, 1, 1, 1, 1, "PM25", 1)], cols)
    got = {(r.city, r.change, r.aqi) for r in city_day_changes(before, after).collect()}
    assert got == {("A", "changed", 2), ("B", "removed", None), ("D", "added", 1)}


def test_stream_ingest_restarts_without_loss(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("stream")))
    checkpoint = f"{layers.root}/_checkpoint"
    for batch in upload_batches(snaps, even_upload_bounds(snaps, 3)):
        snapshot_landing(spark, batch, layers.landing)
        run_available(spark, layers, checkpoint, refresh=True)
    run_available(spark, layers, checkpoint, refresh=True)
    want = raw_table(spark, full.raw).drop("json_data", "_copy_data_ts")
    got = raw_table(spark, layers.raw).drop("json_data", "_copy_data_ts")
    assert rows_of(got) == rows_of(want)
    assert_same_tables(spark, layers, full)
    # Landing the same rows again replaces the files; the stream loads nothing new.
    snapshot_landing(spark, snaps, layers.landing)
    run_available(spark, layers, checkpoint, refresh=True)
    assert spark.read.parquet(layers.raw).count() == spark.read.parquet(full.raw).count()


def test_stream_in_many_small_triggers(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("stream_small")))
    checkpoint = f"{layers.root}/_checkpoint"
    first, second = upload_batches(snaps, even_upload_bounds(snaps, 2))
    snapshot_landing(spark, first, layers.landing)
    run_available(spark, layers, checkpoint, refresh=True, max_files_per_trigger=9)
    snapshot_landing(spark, second, layers.landing)
    run_available(spark, layers, checkpoint, refresh=True, max_files_per_trigger=9)
    assert_same_tables(spark, layers, full)


def test_arrival_order_does_not_matter(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("reversed")))
    for batch in reversed(upload_batches(snaps, even_upload_bounds(snaps, 3))):
        apply_batch(spark, layers, batch)
    assert_same_tables(spark, layers, full)


def test_resume_after_load_without_rebuild(spark, snaps, full, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("crash")))
    first, second = upload_batches(snaps, even_upload_bounds(snaps, 2))
    apply_batch(spark, layers, first)
    # The second batch is loaded, then the run stops before rebuilding the tables.
    land_and_load(spark, layers, second)
    apply_batch(spark, layers, second)
    assert_same_tables(spark, layers, full)
