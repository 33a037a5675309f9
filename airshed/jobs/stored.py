"""Jobs that build the stored tables from fetched snapshots and answer from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.snapshots import built_layers, loaded_run
from airshed.operators import accuracy, nearby, outlook, reports, serving
from airshed.operators.transform import pollutant_pivot
from airshed.plans.build import city_day_table, read_layer
from airshed.plans.serve import StoredTables
from airshed.session import checkpointed
from airshed.sources.tables import read_table


def dashboard_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's whole drill-down menu, each entry with its places in the lists."""
    return StoredTables(spark, built_layers(spark, data_dir, "dashboard_menu", "all")).menu()


def stored_station_day_trend(spark: SparkSession, data_dir: str, state: str | None = None, city: str | None = None,
                             station: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Hourly series of one station and day (default: the menu's first station, on the newest date)."""
    tables = StoredTables(spark, built_layers(spark, data_dir, "stored_station_day_trend", "all"))
    chosen = (state, city, station, day)
    if None in chosen:
        chosen = tuple(first if c is None else c for c, first in zip(chosen, tables.first_selection(), strict=True))
    return tables.station_day_trend(*chosen)


def station_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charts of the station page: AQI and every measure by hour, for the menu's first station on the newest date."""
    return serving.station_series(stored_station_day_trend(spark, data_dir))


def stored_latest_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's place, AQI and colour at the newest snapshot time, from the stored files of that date."""
    return StoredTables(spark, built_layers(spark, data_dir, "stored_latest_station_map", "all")).latest_station_map()


def stored_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI of each city-hour that was requested on the dashboard, from the stored files of the requested dates."""
    tables = StoredTables(spark, built_layers(spark, data_dir, "stored_city_hours", "all"))
    return tables.dashboard_request_city_hours(read_table(spark, data_dir, "dashboard_requests"))


def city_day_trend(spark: SparkSession, data_dir: str, state: str | None = None, city: str | None = None,
                   day: dt.date | None = None) -> DataFrame:
    """One city's hours beside its daily AQI (default: the menu's first city, on the newest date)."""
    tables = StoredTables(spark, built_layers(spark, data_dir, "city_day_trend", "all"))
    chosen = (state, city, day)
    if None in chosen:
        first_state, first_city, _, newest = tables.first_selection()
        chosen = tuple(f if c is None else c for c, f in zip(chosen, (first_state, first_city, newest), strict=True))
    return tables.city_day_trend(*chosen)


def city_aqi_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's air by month, quarter and year."""
    return reports.city_aqi_calendar(city_day_table(spark, built_layers(spark, data_dir, "city_aqi_calendar", "all")))


def city_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured, missing and unreadable values behind each city's day."""
    layers = built_layers(spark, data_dir, "city_day_coverage", "cleaned")
    return reports.city_day_coverage(read_layer(spark, layers, "cleaned"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a known station delivered no value."""
    layers = built_layers(spark, data_dir, "station_outages", "cleaned")
    return reports.station_outages(read_layer(spark, layers, "cleaned"))


def reporting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays, missing hours and corrections of each day's snapshots."""
    return reports.reporting_latency(loaded_run(spark, data_dir, "reporting_latency").raw())


def reading_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's accuracy by day. Every reading is stored with the rules it breaks, the bad ones in a folder of their own."""
    run = loaded_run(spark, data_dir, "reading_accuracy")
    checked = accuracy.checked_readings(run.documents()).withColumn("accurate", F.size("broken") == 0)
    checked.write.partitionBy("accurate").parquet(run.layers.checked_readings)
    return accuracy.station_accuracy(spark.read.schema(checked.schema).parquet(run.layers.checked_readings))


def city_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AQI expected in each city for the next six hours, at every hour on record, beside what came."""
    return outlook.city_aqi_forecast(read_layer(spark, built_layers(spark, data_dir, "city_aqi_forecast", "all"), "city_hour"))


def nearby_station_estimates(spark: SparkSession, data_dir: str, radius_km: float = nearby.RADIUS_KM) -> DataFrame:
    """Every station value beside its estimate from the stations within ``radius_km`` at the same hour."""
    layers = built_layers(spark, data_dir, "nearby_station_estimates", "cleaned")
    return nearby.nearby_station_estimates(checkpointed(pollutant_pivot(read_layer(spark, layers, "cleaned"))), radius_km)
