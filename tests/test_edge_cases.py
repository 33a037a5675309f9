"""Edge cases of the scoring, roll-up and serving rules on small made-up rows."""

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from airshed.operators import serving
from airshed.operators.model import aqi_fact_table, date_dimension, location_dimension
from airshed.operators.rollups import city_daily_aqi, city_hourly_aqi
from airshed.plans.incremental import land_and_load
from airshed.plans.layers import Layers
from airshed.plans.versions import current_version
from airshed.plans.build import read_layer, refresh_layers
from airshed.schema import SCORE_MEASURES

MEANS = ", ".join(f"{m} decimal(16,6)" for m in SCORE_MEASURES)


def test_city_hour_scores_round_for_the_rule_but_not_the_value(spark):
    rows = [(dt.datetime(2024, 1, 1, 0), "India", "S", "A", *map(Decimal, ["10.2", "10.4", "1", "1", "0", "0", "0"])),
            (dt.datetime(2024, 1, 1, 0), "India", "S", "B", *map(Decimal, ["10", "0", "0.4", "1", "0", "0", "0"])),
            (dt.datetime(2024, 1, 1, 0), "India", "S", "C", *map(Decimal, ["0.5", "0", "2.5", "0", "0.5", "0", "0"]))]
    means = spark.createDataFrame(rows, f"measurement_time timestamp_ntz, country string, state string, city string, {MEANS}")
    got = {r.city: (r.prominent_pollutant, r.aqi) for r in city_hourly_aqi(means).collect()}
    assert got["A"] == ("PM25", Decimal("10.400000"))
    assert got["B"] == ("PM25", Decimal("0E-6"))
    # 2.5 rounds to 3 (SO2), 0.5 to 1: criteria 1 + 2 = 3, so the AQI is the unrounded 2.5.
    assert got["C"] == ("SO2", Decimal("2.500000"))


def test_daily_means_round_exact_halves_away_from_zero(spark):
    hours = [("2024-01-01 00:00:00", "64.333333"), ("2024-01-01 01:00:00", "64.666667"),
             ("2024-01-02 00:00:00", "-2.5"), ("2024-01-02 01:00:00", "-2.5")]
    rows = [(dt.datetime.fromisoformat(ts), "India", "S", "A", Decimal(v), *[Decimal("0")] * 6,
             "PM25", Decimal("0")) for ts, v in hours]
    hourly = spark.createDataFrame(
        rows, f"measurement_time timestamp_ntz, country string, state string, city string, {MEANS}, "
              "prominent_pollutant string, aqi decimal(16,6)")
    got = {r.measurement_date.day: r.pm25_avg for r in city_daily_aqi(hourly).collect()}
    assert got == {1: 65, 2: -3}


def test_serving_with_apostrophes_and_display_names(spark, scratch_dir):
    # Made-up snapshot with a quote in the station name and seven distinct measures.
    name = "O'Brien Rd, Alpha"
    values = {"PM2.5": "11", "PM10": "22", "SO2": "33", "NO2": "44", "NH3": "55", "CO": "66", "OZONE": "77"}
    recs = [{"country": "India", "state": "Tamil_Nadu", "city": "Alpha", "station": name,
             "last_update": "01-03-2024 11:00:00" if i == 0 else "01-03-2024 10:00:00",
             "latitude": "13.5", "longitude": "80.5", "pollutant_id": k, "pollutant_avg": v}
            for i, (k, v) in enumerate(values.items())]
    body = json.dumps({"total": 7, "version": "2.1", "records": recs})
    snaps = spark.createDataFrame(pd.DataFrame([(1, dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc),
                                                 dt.datetime(2024, 3, 1, 6, 5, tzinfo=dt.timezone.utc), body)],
                                               columns=["run_id", "fetched_at", "uploaded_at", "body"]))
    layers = Layers(scratch_dir)
    land_and_load(spark, layers, snaps)
    refresh_layers(spark, layers)
    cleaned = read_layer(spark, layers, "cleaned")
    # Every record takes the first record's time, whatever its own last_update says.
    assert {r.idx_record_ts for r in cleaned.collect()} == {dt.datetime(2024, 3, 1, 11)}
    fact, dates, locs = (current_version(spark, layers).read("fact"), read_layer(spark, layers, "date_dim"),
                         read_layer(spark, layers, "location_dim"))
    trend = serving.station_day_trend(fact, dates, locs, "Tamil Nadu", "Alpha", name, dt.date(2024, 3, 1))
    row = trend.first()
    assert (row.station, row.pm25_avg, row.co_avg, row.o3_avg, row.aqi) == (name, 11, 66, 77, 77)
    views = serving.station_views(trend)
    series = views["pollutants"].first().asDict()
    assert series == {"hour": 11, "PM2.5": 11, "PM10": 22, "SO2": 33, "NO2": 44, "NH3": 55,
                      "CO": 66, "O3": 77}
    assert views["points"].first().lat == 13.5
    long_rows = serving.station_readings(cleaned.withColumn("state", F.replace("state", F.lit("_"), F.lit(" "))),
                                         "India", "Tamil Nadu", name)
    assert long_rows.count() == 7 and long_rows.first().measurement_hour == 11


def test_star_rows_multiply_for_co_located_stations(spark):
    ts = dt.datetime(2024, 1, 1, 5)
    rows = [(ts, "India", "S", "C1", "A", Decimal("1.0000000"), Decimal("2.0000000"), 10, 20, 30, 0, 0, 0, 0),
            (ts, "India", "S", "C1", "B", Decimal("1.0000000"), Decimal("2.0000000"), 40, 50, 60, 0, 0, 0, 0)]
    wide = spark.createDataFrame(rows, "idx_record_ts timestamp_ntz, country string, state string, "
                                       "city string, station string, latitude decimal(12,7), "
                                       "longitude decimal(12,7), pm10_avg long, pm25_avg long, so2_avg long, "
                                       "nh3_avg long, no2_avg long, co_avg long, o3_avg long")
    from airshed.operators.model import star_join
    star = star_join(aqi_fact_table(wide), date_dimension(wide), location_dimension(wide))
    assert star.count() == 4
    assert {r.station for r in star.collect()} == {"A", "B"}
