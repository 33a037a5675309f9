"""Answers from stored tables equal those worked out from the same feed's expected figures."""

import pytest

from airshed.jobs import stored
from airshed.schema import SCORE_MEASURES
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    spark.createDataFrame(golden.snapshot_rows()).write.parquet(f"{root}/snapshot_files.parquet")
    return root


def test_station_day_is_the_menus_first_one(spark, folder):
    rows = stored.stored_station_day_trend(spark, folder, "Tamil Nadu", "Alpha", "A", golden.DAY).collect()
    assert [(r.hour, r.aqi) for r in rows] == [(11, 70), (23, 101)]
    first = stored.dashboard_menu(spark, folder).where("state_rank = 1 AND city_rank = 1 AND station_rank = 1").first()
    assert {r.station for r in stored.stored_station_day_trend(spark, folder).collect()} == {first.station}


def test_station_views_hold_every_measure_newest_first(spark, folder):
    trend = {r.hour: r for r in stored.stored_station_day_trend(spark, folder).collect()}
    rows = stored.station_views(spark, folder).collect()
    names = ["AQI", "PM2.5", "PM10", "SO2", "NO2", "NH3", "CO", "O3"]
    expected = [(t, name, float(trend[t][c])) for t in sorted(trend, reverse=True)
                for name, c in zip(names, ["aqi", "pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg"], strict=True)]
    assert [(r.hour, r.series, r.value) for r in rows] == expected and len(SCORE_MEASURES) == 7


def test_map_and_city_days(spark, folder):
    points = {(r.latitude, r.aqi, r.color) for r in stored.stored_latest_station_map(spark, folder).collect()}
    assert points == {(13.0000001, 101, "#FFFF00"), (28.6, 0, "#00B150")}
    hours = stored.city_day_trend(spark, folder, "Tamil Nadu", "Alpha", golden.DAY).collect()
    assert [format(r.aqi.normalize(), "f") for r in hours] == [golden.HOUR["Alpha", h][2] for h in (11, 23)]
    assert {r.daily_aqi for r in hours} == {golden.DAY_ROWS["Alpha"][2]}


def test_requested_city_hours(spark, folder, tmp_path):
    snaps = spark.read.parquet(f"{folder}/snapshot_files.parquet")
    snaps.write.parquet(f"{tmp_path}/snapshot_files.parquet")
    hour = f"TIMESTAMP_NTZ'{golden.DAY} 11:00:00'"
    spark.sql(f"""SELECT request_id, 'city_hour' AS kind, city, {hour} AS selected_hour
                  FROM VALUES (1L, 'Alpha'), (1L, 'Alpha'), (2L, 'Nowhere') AS r(request_id, city)""").write.parquet(
        f"{tmp_path}/dashboard_requests.parquet")
    rows = stored.stored_city_hours(spark, str(tmp_path)).collect()
    assert [(r.request_id, r.city, format(r.aqi.normalize(), "f")) for r in rows] == [(1, "Alpha", golden.HOUR["Alpha", 11][2])]
