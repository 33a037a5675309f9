"""Odd documents lose no rows, and stopped or failed builds leave sound tables. All documents are made up."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airshed.operators.flatten import typed_readings
from airshed.jobs import snapshots, stored, streams
from airshed.plans import build, versions
from airshed.plans.incremental import apply_batch, late_correction_refresh
from airshed.plans.layers import Layers
from airshed.plans.versions import current_version
from airshed.sources.raw import raw_table, with_header
from tests.test_refresh import assert_same_tables

UTC = dt.timezone.utc
PLACE = {"country": "India", "latitude": "10.5", "longitude": "70.5"}


def snapshot(run_id, day, records):
    body = json.dumps({"total": str(len(records)), "version": "1.0", "records": records})
    at = dt.datetime(2024, 3, day, 6, run_id, tzinfo=UTC)
    return run_id, at, at, body


def reading(day, city, station, value="50", **fields):
    return PLACE | {"state": "S", "city": city, "station": station, "last_update": f"{day:02}-03-2024 11:00:00",
                    "pollutant_id": "PM10", "pollutant_min": value, "pollutant_max": value, "pollutant_avg": value} | fields


def fetched(spark, *rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["run_id", "fetched_at", "uploaded_at", "body"]))


def raw_documents(spark, *bodies):
    rows = [(i, dt.datetime(2024, 3, 1, 11), f"f{i}", dt.datetime(2024, 3, 1, 12, i), f"m{i}", 1, "1", body)
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, """id long, idx_record_ts timestamp_ntz, _stg_file_name string,
        _stg_file_load_ts timestamp, _stg_file_md5 string, record_count long, json_version string, body string""")


def test_text_after_the_document_is_invalid(spark):
    good = snapshot(1, 1, [reading(1, "X", "A")])[3]
    bodies = [good, good + " junk", good + good, good + "," + good, f"\n {good} \n", None]
    rows = with_header(spark.createDataFrame(list(enumerate(bodies)), "i int, body string")).collect()
    assert [r.reject_reason for r in sorted(rows)] == [None, "not_json", "not_json", "not_json", None, "not_json"]


def test_nothing_valid_yet(spark, scratch_dir):
    layers = Layers(scratch_dir)
    bad = (1, dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC), "{")
    assert apply_batch(spark, layers, fetched(spark, bad)) == []
    assert raw_table(spark, layers.raw).count() == 0 and build.city_day_table(spark, layers).count() == 0


def test_correction_with_nothing_before_it(spark, scratch_dir):
    snaps = fetched(spark, snapshot(1, 1, [reading(1, "X", "A")]))
    changes = late_correction_refresh(spark, Layers(scratch_dir), snaps, dt.datetime(2024, 3, 1, tzinfo=UTC)).collect()
    assert [(r.city, r.change) for r in changes] == [("X", "added")]


def test_readers_see_whole_versions_only(spark, scratch_dir):
    layers = Layers(scratch_dir)
    days = spark.range(3).select("id", F.expr("date'2024-03-01' + int(id)").alias("measurement_date"))

    def seen():
        return {name: sorted(tuple(r) for r in current_version(spark, layers).read(name).collect()) for name in ("fact", "date_dim")}

    first = versions.Build(spark, layers)
    first.write("fact", days)
    assert current_version(spark, layers) is None
    first.write("date_dim", days)
    first.publish()
    old, reader = seen(), current_version(spark, layers)
    assert [r[0] for r in old["fact"]] == [0, 1, 2]

    dates = [dt.date(2024, 3, 2), dt.date(2024, 3, 3)]
    later = days.where("id = 1").withColumn("id", F.lit(9).cast("long"))
    second = versions.Build(spark, layers, dates)
    second.write("fact", later)
    with pytest.raises(PySparkException):
        second.write("date_dim", days.withColumn("id", F.raise_error("bad value").cast("long")))
    assert seen() == old  # the build stopped
    third = versions.Build(spark, layers, dates)
    third.write("fact", later)
    third.write("date_dim", later)
    assert seen() == old
    third.publish()
    assert [r[0] for r in seen()["fact"]] == [0, 9] and seen()["fact"] == seen()["date_dim"]
    assert [r[0] for r in current_version(spark, layers).read("fact", dates).collect()] == [9]
    assert reader.read("fact").count() == 3  # who began with the old version keeps it


def test_one_date_is_refreshed_without_reading_all_locations(spark, scratch_dir, monkeypatch):
    step, whole = Layers(f"{scratch_dir}/step"), Layers(f"{scratch_dir}/whole")
    # Station B leaves day 1 with the third file; C shares the coordinates of A.
    files = [snapshot(1, 1, [reading(1, "X", "A"), reading(1, "X", "B", latitude="11.5")]), snapshot(2, 2, [reading(2, "X", "A")]),
             snapshot(3, 1, [reading(1, "X", "A", "70")]), snapshot(4, 3, [reading(3, "X", "A"), reading(3, "Y", "C")])]
    read, asked = versions.Version.read, []
    monkeypatch.setattr(versions.Version, "read", lambda self, name, dates=None: asked.append((name, dates)) or read(self, name, dates))
    scans = []
    for file in files:
        asked.clear()
        apply_batch(spark, step, fetched(spark, file))
        scans.append(("location_days", None) in asked)
    assert scans == [True, False, False, True]  # the first build reads its only dates, the last one looks for other dates of A
    apply_batch(spark, whole, fetched(spark, *files))
    assert_same_tables(spark, step, whole)
    assert {r.station for r in build.read_layer(spark, step, "location_dim").collect()} == {"A", "C"}


NO_ROWS = [snapshots.cleaned_readings, snapshots.transformed_readings, snapshots.full_refresh_build, snapshots.snapshot_station_counts,
           stored.dashboard_menu, stored.stored_station_day_trend, stored.city_day_trend, stored.city_aqi_calendar,
           stored.city_day_coverage, stored.station_outages, stored.reporting_latency, streams.stream_city_hourly]


@pytest.mark.parametrize("job", NO_ROWS, ids=lambda job: job.__name__)
def test_jobs_without_a_valid_snapshot(spark, scratch_dir, job):
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    fetched(spark, (1, at, at, "{"), (2, at, at + dt.timedelta(hours=1), "")).write.parquet(f"{scratch_dir}/snapshot_files.parquet")
    result = job(spark, scratch_dir)
    assert result.collect() == [] and len(result.columns) > 3


@pytest.mark.parametrize("step", ["city_hour_means"])
def test_stopped_refresh_catches_up(spark, scratch_dir, monkeypatch, step):
    first = fetched(spark, snapshot(1, 1, [reading(1, "X", "A")]))
    second = fetched(spark, snapshot(2, 2, [reading(2, "Y", "B")]))  # at A's coordinates
    stopped, whole = Layers(f"{scratch_dir}/stopped"), Layers(f"{scratch_dir}/whole")
    apply_batch(spark, stopped, first)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(build, step, stop)
        with pytest.raises(KeyboardInterrupt):
            apply_batch(spark, stopped, second)
    apply_batch(spark, stopped, second)
    apply_batch(spark, whole, first.union(second))
    assert_same_tables(spark, stopped, whole)
