"""The hand-worked three-file feed through every layer, from JSON files to city days."""

import gzip
from decimal import Decimal

import pytest

from airshed.jobs import snapshots
from airshed.operators import serving
from airshed.plans.build import read_layer, refresh_layers
from airshed.plans.incremental import land_and_load
from airshed.plans.layers import Layers
from airshed.plans.versions import current_version
from airshed.schema import SCORE_MEASURES
from tests import golden


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    data_dir = root / "input"
    data_dir.mkdir()
    spark.createDataFrame(golden.snapshot_rows()).write.parquet(str(data_dir / "snapshot_files.parquet"))
    layers = Layers(str(root / "tables"))
    snaps = spark.read.parquet(str(data_dir / "snapshot_files.parquet"))
    land_and_load(spark, layers, snaps)
    refresh_layers(spark, layers)
    return str(data_dir), layers


def test_raw_and_cleaned_counts(spark, built):
    _, layers = built
    assert spark.read.parquet(layers.raw).count() == 3
    cleaned = read_layer(spark, layers, "cleaned")
    assert cleaned.count() == 23
    assert cleaned.where("pollutant_avg = '999'").count() == 0


def test_dimensions(spark, built):
    _, layers = built
    dates = read_layer(spark, layers, "date_dim")
    assert sorted(r.aqi_hour for r in dates.collect()) == [12, 24]
    locs = read_layer(spark, layers, "location_dim").collect()
    assert len(locs) == 3
    assert {r.state for r in locs} == {"Tamil Nadu", "Delhi"}
    assert {r.latitude for r in locs} == {Decimal("13.0000001"), Decimal("13.1000000"),
                                          Decimal("28.6000000")}


def test_fact_rows(spark, built):
    _, layers = built
    wide = read_layer(spark, layers, "transformed")
    from airshed.operators.model import scored_readings
    got = {(r.station, r.measurement_time.hour):
           (tuple(r[m] for m in SCORE_MEASURES), r.prominent_pollutant, r.aqi)
           for r in scored_readings(wide).collect()}
    assert got == golden.FACT
    assert read_layer(spark, layers, "fact").count() == 5


def test_city_hours(spark, built):
    _, layers = built
    got = {(r.city, r.measurement_time.hour):
           (tuple(format(r[m].normalize(), "f") for m in SCORE_MEASURES), r.prominent_pollutant,
            format(r.aqi.normalize(), "f"))
           for r in read_layer(spark, layers, "city_hour").collect()}
    assert got == golden.HOUR


def test_city_days(spark, built):
    _, layers = built
    rows = current_version(spark, layers).read("city_day").collect()
    got = {r.city: (tuple(r[m] for m in SCORE_MEASURES), r.prominent_pollutant, r.aqi) for r in rows}
    assert got == golden.DAY_ROWS
    assert {r.measurement_date for r in rows} == {golden.DAY}


def test_latest_map_and_trend(spark, built):
    _, layers = built
    fact = current_version(spark, layers).read("fact")
    dates = read_layer(spark, layers, "date_dim")
    locs = read_layer(spark, layers, "location_dim")
    points = {(r.latitude, r.aqi, r.color) for r in serving.latest_station_map(fact, dates, locs).collect()}
    assert points == {(13.0000001, 101, "#FFFF00"), (28.6, 0, "#00B150")}
    trend = serving.station_day_trend(fact, dates, locs, "Tamil Nadu", "Alpha", "A", golden.DAY)
    assert [(r.hour, r.aqi) for r in trend.collect()] == [(11, 70), (23, 101)]
    head = serving.station_headline(trend).first()
    assert (head.station, head.hour, head.aqi) == ("A", 23, 101)
    # Wrong spelling, wrong case and a day without data give no rows.
    assert serving.station_day_trend(fact, dates, locs, "Tamil_Nadu", "Alpha", "A", golden.DAY).count() == 0
    assert serving.station_day_trend(fact, dates, locs, "Tamil Nadu", "alpha", "A", golden.DAY).count() == 0
    assert serving.station_headline(serving.station_day_trend(
        fact, dates, locs, "Tamil Nadu", "Alpha", "A", golden.DAY.replace(day=2))).count() == 0


def test_landing_round_trip(spark, built):
    _, layers = built
    from airshed.sources.landing import snapshot_file_inventory
    inv = {r.path: r for r in snapshot_file_inventory(spark, layers.landing).collect()}
    bodies = golden.snapshot_rows()
    assert len(inv) == 3
    for name in inv:
        with open(f"{layers.landing}/{name}", "rb") as fh:
            text = gzip.decompress(fh.read()).decode("utf-8")
        assert text in set(bodies.body)
    assert "india/2024_03_01/air_quality_data_2024_03_01_11_04_00.json.gz" in inv


def test_full_refresh_job_matches(spark, built):
    data_dir, _ = built
    rows = snapshots.full_refresh_build(spark, data_dir).collect()
    got = {r.city: (tuple(r[m] for m in SCORE_MEASURES), r.prominent_pollutant, r.aqi) for r in rows}
    assert got == golden.DAY_ROWS
