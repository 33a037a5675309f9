"""Jobs over the flat export of the feed (``feed_records``), one per query.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame built
from the whole export: cleaning keeps the newest file per snapshot time, the
wide table, star schema and roll-ups follow, and serving queries pick their
selection from the dashboard's request log when none is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import (
    aqi_score, prominent_pollutant, register_functions, row_maximum, sub_index_criteria,
)
from airshed.functions.calendar import ntz_literal
from airshed.jobs.common import DEFAULT_COUNTRY, FlatModel, busiest_selection, stored_result
from airshed.operators import model, quality, rollups, serving, transform
from airshed.schema import SCORE_MEASURES
from airshed.sources import flat as sources

_ROW_ID = ("idx_record_ts", "station", "latitude", "longitude")


def flat_cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned long rows of the export: every row of the newest file per snapshot time."""
    return sources.flat_cleaned_readings(FlatModel(spark, data_dir).feed)


def pollutant_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot time and location with the largest text reading per pollutant."""
    return FlatModel(spark, data_dir).pivot


def imputed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivoted readings with missing markers as zero and numbers rounded half away from zero."""
    return FlatModel(spark, data_dir).imputed


def state_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide station-hour table: imputed rows with state names spelled with spaces."""
    return FlatModel(spark, data_dir).wide


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: each snapshot time with calendar parts and its hashed key."""
    return FlatModel(spark, data_dir).dates


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: each six-column location keyed by a hash of its coordinates."""
    return model.location_dimension(transform.state_normalization(FlatModel(spark, data_dir).cleaned))


def aqi_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows: hashed keys, seven measures, prominent pollutant and AQI per wide row."""
    return FlatModel(spark, data_dir).fact


def scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows with calendar parts, prominent pollutant and AQI alongside the measures."""
    return FlatModel(spark, data_dir).scored


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date, location and row keys computed for every wide row."""
    return model.surrogate_keys(FlatModel(spark, data_dir).wide)


def star_joined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to both dimensions; co-located stations multiply rows."""
    return FlatModel(spark, data_dir).star


def location_key_collisions(spark: SparkSession, data_dir: str, key: int | None = None) -> DataFrame:
    """Location keys covering several location rows (or every row of one key)."""
    return model.location_key_collisions(FlatModel(spark, data_dir).locations, key)


def city_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per city and snapshot time over the joined star rows."""
    return FlatModel(spark, data_dir).means


def city_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the city-hour table: hourly means scored with a fractional AQI."""
    return stored_result(FlatModel(spark, data_dir).hourly, "city_hourly_aqi")


def city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the city-day table, partitioned by date: rounded means of hourly means, scored again."""
    return stored_result(FlatModel(spark, data_dir).daily, "city_daily_aqi", "measurement_date")


def round_half_up_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly city means rounded to whole numbers, halves away from zero."""
    return rollups.round_half_up_values(FlatModel(spark, data_dir).means)


def top_polluted_cities_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k cities with the highest daily AQI, with their rank."""
    return rollups.top_polluted_cities_daily(FlatModel(spark, data_dir).daily, k)


def prominent_pollutant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prominent pollutant of each wide row."""
    wide = FlatModel(spark, data_dir).wide
    return wide.select(*_ROW_ID, prominent_pollutant(*SCORE_MEASURES).alias("prominent_pollutant"))


def sub_index_criteria_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each wide row meets the AQI data rule (0 to 3)."""
    wide = FlatModel(spark, data_dir).wide
    return wide.select(*_ROW_ID, sub_index_criteria(*SCORE_MEASURES).alias("criteria"))


def aqi_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AQI of each wide row."""
    wide = FlatModel(spark, data_dir).wide
    return wide.select(*_ROW_ID, aqi_score(*SCORE_MEASURES).alias("aqi"))


def row_maximum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest of the seven measures of each wide row."""
    wide = FlatModel(spark, data_dir).wide
    return wide.select(*_ROW_ID, row_maximum(*SCORE_MEASURES).alias("max_value"))


def aqi_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map colour band of each AQI value the fact table holds."""
    return quality.aqi_colors(FlatModel(spark, data_dir).fact)


# Scores the wide rows through the SQL-registered functions.
SCORED_THROUGH_SQL = """
SELECT idx_record_ts, station, latitude, longitude,
       prominent_pollutant(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
         AS prominent_pollutant,
       three_sub_index_criteria(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
         AS criteria,
       CASE WHEN three_sub_index_criteria(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg,
                                          o3_avg) > 2
            THEN greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
            ELSE CAST(0 AS BIGINT) END AS aqi
FROM {view}
"""


def sql_function_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact scoring done in SQL text through the registered scoring functions."""
    register_functions(spark)
    wide = FlatModel(spark, data_dir).wide
    view = "airshed_wide_readings"
    wide.createOrReplaceTempView(view)
    return spark.sql(SCORED_THROUGH_SQL.format(view=view))


def parse_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed time text with its zone-free parse, or null."""
    return quality.parsed_snapshot_times(FlatModel(spark, data_dir).feed)


def reading_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct readable reading text with its whole-number value."""
    return quality.reading_values(FlatModel(spark, data_dir).feed)


def reading_value_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct coordinate text pair as exact, display and floating-point values."""
    return quality.reading_value_casts(FlatModel(spark, data_dir).feed)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each snapshot time, with the dimension's 1-24 hour."""
    return quality.snapshot_calendar_parts(FlatModel(spark, data_dir).cleaned)


def measurement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot time with its wall-clock calendar date."""
    return quality.snapshot_measurement_dates(FlatModel(spark, data_dir).cleaned)


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export rows whose reading is junk text, and whether a winning file holds them."""
    m = FlatModel(spark, data_dir)
    return stored_result(quality.reading_quarantine(m.feed, m.winners), "reading_quarantine")


def unknown_pollutant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings under labels the pivot ignores, counted per label."""
    return quality.unknown_pollutant_labels(FlatModel(spark, data_dir).cleaned)


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """States arriving in two spellings, with the station-hours they split."""
    return quality.state_spelling_variants(FlatModel(spark, data_dir).cleaned)


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n cleaned rows in a total order, for inspection."""
    return serving.ordered_preview(FlatModel(spark, data_dir).cleaned, n)


def ordered_city_report(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """City-hour rows ordered by state, city and time, optionally the first n."""
    return serving.ordered_city_report(FlatModel(spark, data_dir).hourly, n)


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard list of states, ascending."""
    return serving.list_states(FlatModel(spark, data_dir).locations)


def list_cities(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Dashboard list of one state's cities, descending (default: the busiest requested state)."""
    m = FlatModel(spark, data_dir)
    if state is None:
        pick = busiest_selection(m.requests, "station_day", ("state",), m.locations) or {}
        state = pick.get("state", "")
    return serving.list_cities(m.locations, state)


def list_stations(spark: SparkSession, data_dir: str, state: str | None = None,
                  city: str | None = None) -> DataFrame:
    """Dashboard list of one city's stations, descending (default: the busiest requested city)."""
    m = FlatModel(spark, data_dir)
    if state is None or city is None:
        pick = busiest_selection(m.requests, "station_day", ("state", "city"), m.locations) or {}
        state, city = pick.get("state", ""), pick.get("city", "")
    return serving.list_stations(m.locations, state, city)


def list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard list of dates with any snapshot, newest first."""
    return serving.list_dates(FlatModel(spark, data_dir).dates)


def latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of the date dimension."""
    return serving.latest_hour(FlatModel(spark, data_dir).dates)


def latest_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of every location at the newest snapshot time, with colours."""
    m = FlatModel(spark, data_dir)
    newest = m.winners.agg(F.max("idx_record_ts")).first()[0]
    fact = model.aqi_fact_table(m.wide_rows(F.col("idx_record_ts") == ntz_literal(newest) if newest else F.lit(False)))
    return serving.latest_station_map(fact, m.dates, m.locations)


def _station_day(m: FlatModel, state, city, station, day) -> tuple:
    if None in (state, city, station, day):
        served = m.visits.select("state", "city", "station", F.to_date("measurement_time").alias("selected_date"))
        pick = busiest_selection(m.requests, "station_day",
                                 ("state", "city", "station", "selected_date"), served) or {}
        state, city = pick.get("state", ""), pick.get("city", "")
        station, day = pick.get("station", ""), pick.get("selected_date", dt.date(1970, 1, 1))
    return state, city, station, day


def station_day_trend(spark: SparkSession, data_dir: str, state: str | None = None,
                      city: str | None = None, station: str | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Hourly series of one station and day (default: the busiest servable request)."""
    m = FlatModel(spark, data_dir)
    state, city, station, day = _station_day(m, state, city, station, day)
    named = m.locations.where((F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city))
                              & (F.col("station") == F.lit(station)))
    fact = model.aqi_fact_table(m.wide_rows(F.to_date("idx_record_ts") == F.lit(day), named))
    return serving.station_day_trend(fact, m.dates, m.locations, state, city, station, day)


def station_headline(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """The AQI at the last hour of a station's day."""
    return serving.station_headline(station_day_trend(spark, data_dir, **selection))


def station_recent_first(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """A station's day trend, newest hour first."""
    return serving.station_recent_first(station_day_trend(spark, data_dir, **selection))


def station_history(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                    state: str | None = None, station: str | None = None) -> DataFrame:
    """One station's wide rows with their hour of day, oldest first."""
    m = FlatModel(spark, data_dir)
    if state is None or station is None:
        pick = busiest_selection(m.requests, "station_day", ("state", "station"), m.locations) or {}
        state, station = pick.get("state", ""), pick.get("station", "")
    rows = m.wide_rows((F.col("country") == F.lit(country)) & (F.col("station") == F.lit(station)))
    return serving.station_history(rows, country, state, station)


def city_hour_lookup(spark: SparkSession, data_dir: str, city: str | None = None,
                     ts: dt.datetime | None = None) -> DataFrame:
    """One city at one hour from the city-hour table (default: the busiest servable request)."""
    m = FlatModel(spark, data_dir)
    if city is None or ts is None:
        served = m.visits.select("city", F.col("measurement_time").alias("selected_hour"))
        pick = busiest_selection(m.requests, "city_hour", ("city", "selected_hour"), served) or {}
        city, ts = pick.get("city", ""), pick.get("selected_hour", dt.datetime(1970, 1, 1))
    places = m.locations.where(F.col("city") == F.lit(city))
    fact = model.aqi_fact_table(m.wide_rows(F.col("idx_record_ts") == ntz_literal(ts), places))
    hourly = rollups.city_hourly_aqi(rollups.city_hour_means(model.star_join(fact, m.dates, places)))
    return serving.city_hour_lookup(hourly, city, ts)


def station_hour_lookup(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                        state: str | None = None, city: str | None = None,
                        station: str | None = None, ts: dt.datetime | None = None) -> DataFrame:
    """One station at one snapshot time, scored (default: the busiest servable request)."""
    m = FlatModel(spark, data_dir)
    if None in (state, city, station, ts):
        served = transform.state_normalization(m.cleaned.where(F.col("country") == F.lit(country))).select(
            "state", "city", "station", F.col("idx_record_ts").alias("selected_hour"))
        pick = busiest_selection(m.requests, "station_hour",
                                 ("state", "city", "station", "selected_hour"), served) or {}
        state, city = pick.get("state", ""), pick.get("city", "")
        station, ts = pick.get("station", ""), pick.get("selected_hour", dt.datetime(1970, 1, 1))
    rows = m.wide_rows((F.col("idx_record_ts") == ntz_literal(ts)) & (F.col("station") == F.lit(station)))
    return serving.station_hour_lookup(model.scored_readings(rows), country, state, city, station, ts)


def dashboard_request_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows of every logged station-day request, served in one batch."""
    m = FlatModel(spark, data_dir)
    return serving.dashboard_request_trends(m.requests, m.fact, *m.dimensions)


def dashboard_request_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hour rows of every logged city-hour request, served in one batch."""
    m = FlatModel(spark, data_dir)
    return serving.dashboard_request_city_hours(m.requests, m.hourly)


def dashboard_request_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored station rows of every logged station-hour request, served in one batch."""
    m = FlatModel(spark, data_dir)
    return serving.dashboard_request_station_hours(m.requests, m.scored)

