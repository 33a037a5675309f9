"""Dashboard drill-down queries: lists, station trends, lookups and the map.

Every function returns a lazy DataFrame; only the caller's action brings rows
to the Spark driver. Selections are compared as exact text through column
expressions (never pasted into SQL), so quotes in names are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import aqi_color
from airshed.functions.calendar import ntz_literal
from airshed.operators.joins import broadcast_if_small
from airshed.schema import DISPLAY_COORD_TYPE, LOCATION, SCORE_MEASURES, WIDE_MEASURES

TREND_COLUMNS = ("hour", "state", "city", "station", "latitude", "longitude",
                 *SCORE_MEASURES, "prominent_pollutant", "aqi")


def list_states(locations: DataFrame) -> DataFrame:
    return locations.select("state").distinct().orderBy(F.col("state").asc_nulls_last())


def list_cities(locations: DataFrame, state: str) -> DataFrame:
    return (locations.where(F.col("state") == F.lit(state)).select("city").distinct()
            .orderBy(F.col("city").desc_nulls_first()))


def list_stations(locations: DataFrame, state: str, city: str) -> DataFrame:
    return (locations.where((F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city)))
            .select("station").distinct().orderBy(F.col("station").desc_nulls_first()))


def list_dates(dates: DataFrame) -> DataFrame:
    """Dates with any snapshot, newest first, whatever station is selected."""
    return (dates.select(F.to_date("measurement_time").alias("measurement_date")).distinct()
            .orderBy(F.col("measurement_date").desc()))


def _fact_for_date(fact: DataFrame, day) -> DataFrame:
    # A stored fact table carries its partition column; filtering on it prunes
    # every other date's files.
    if "measurement_date" in fact.columns and day is not None:
        return fact.where(F.col("measurement_date") == F.lit(day))
    return fact


def _trend_select(joined: DataFrame, extra=()) -> DataFrame:
    return joined.select(
        *extra,
        F.hour("measurement_time").alias("hour"), "state", "city", "station",
        F.col("latitude").cast(DISPLAY_COORD_TYPE).alias("latitude"),
        F.col("longitude").cast(DISPLAY_COORD_TYPE).alias("longitude"),
        *SCORE_MEASURES, "prominent_pollutant", "aqi")


def station_day_trend(fact: DataFrame, dates: DataFrame, locations: DataFrame,
                      state: str, city: str, station: str, day: dt.date) -> DataFrame:
    """Hourly series of one station and day, oldest first.

    Both dimensions are filtered first and broadcast (a day has at most a few
    dozen snapshot times, a name triple a few location rows). Facts of a
    co-located station join too, as the location key covers the coordinates.
    """
    d = broadcast_if_small(dates.where(F.to_date("measurement_time") == F.lit(day))
                           .select("date_pk", "measurement_time"))
    loc = broadcast_if_small(locations.where(
        (F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city))
        & (F.col("station") == F.lit(station))).select("location_pk", *LOCATION))
    f = _fact_for_date(fact, day)
    joined = (f.join(d, f["date_fk"] == d["date_pk"], "inner")
              .join(loc, f["location_fk"] == loc["location_pk"], "inner"))
    return _trend_select(joined.orderBy("measurement_time"))


def station_headline(trend: DataFrame) -> DataFrame:
    """AQI at the last hour of the trend; the largest AQI if that hour repeats."""
    return trend.groupBy("station").agg(
        F.max("hour").alias("hour"),
        F.max_by("aqi", F.struct("hour", "aqi")).alias("aqi"))


def station_recent_first(trend: DataFrame) -> DataFrame:
    return trend.orderBy(F.col("hour").desc())


def latest_hour(dates: DataFrame) -> DataFrame:
    """The date dimension row with the newest snapshot time (top-1, no full sort)."""
    return dates.orderBy(F.col("measurement_time").desc()).limit(1)


def latest_station_map(fact: DataFrame, dates: DataFrame, locations: DataFrame,
                       bands=None) -> DataFrame:
    """Every location at the newest snapshot time overall, with its AQI colour.

    The newest time is a one-row top-1 result, so broadcasting it is bounded.
    """
    latest = F.broadcast(latest_hour(dates).select("date_pk"))
    loc = broadcast_if_small(locations.select("location_pk", "latitude", "longitude"))
    at_latest = fact.join(latest, fact["date_fk"] == latest["date_pk"], "inner")
    joined = at_latest.join(loc, at_latest["location_fk"] == loc["location_pk"], "inner")
    color = aqi_color("aqi") if bands is None else aqi_color("aqi", bands)
    return joined.select(F.col("latitude").cast("double").alias("latitude"),
                         F.col("longitude").cast("double").alias("longitude"),
                         "aqi", color.alias("color"))


def city_hour_lookup(hourly: DataFrame, city: str, ts: dt.datetime) -> DataFrame:
    """One city at one hour; a city name in two states gives two rows."""
    return hourly.where((F.col("city") == F.lit(city))
                        & (F.col("measurement_time") == ntz_literal(ts)))


def station_hour_lookup(scored: DataFrame, country: str, state: str, city: str, station: str,
                        ts: dt.datetime) -> DataFrame:
    """One station at one snapshot time, pivoted and scored."""
    hit = scored.where(
        (F.col("country") == F.lit(country)) & (F.col("state") == F.lit(state))
        & (F.col("city") == F.lit(city)) & (F.col("station") == F.lit(station))
        & (F.col("measurement_time") == ntz_literal(ts)))
    return hit.select(F.col("measurement_time").alias("idx_record_ts"), "country", "state", "city",
                      "station", "latitude", "longitude", *WIDE_MEASURES,
                      "prominent_pollutant", "aqi")


def station_history(wide: DataFrame, country: str, state: str, station: str) -> DataFrame:
    """One station's wide rows with their hour of day, oldest first."""
    hit = wide.where((F.col("country") == F.lit(country)) & (F.col("state") == F.lit(state))
                     & (F.col("station") == F.lit(station)))
    return (hit.select(F.hour("idx_record_ts").alias("measurement_hour"), "idx_record_ts",
                       "country", "state", "city", "station", "latitude", "longitude",
                       *WIDE_MEASURES)
            .orderBy("idx_record_ts", F.col("city").asc_nulls_last(),
                     F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()))


def station_readings(readings: DataFrame, country: str, state: str, station: str) -> DataFrame:
    """One station's rows with their hour of day, oldest first, in long or wide form.

    Long cleaned rows (one per reading, with ``pollutant_id``) keep their
    reading columns; wide rows are served as :func:`station_history`.
    """
    if "pollutant_id" not in readings.columns:
        return station_history(readings, country, state, station)
    hit = readings.where((F.col("country") == F.lit(country)) & (F.col("state") == F.lit(state))
                         & (F.col("station") == F.lit(station)))
    return (hit.select(F.hour("idx_record_ts").alias("measurement_hour"), "idx_record_ts",
                       "country", "state", "city", "station", "latitude", "longitude",
                       "pollutant_id", "pollutant_min", "pollutant_max", "pollutant_avg")
            .orderBy("idx_record_ts", F.col("city").asc_nulls_last(),
                     F.col("pollutant_id").asc_nulls_last()))


def ordered_city_report(hourly: DataFrame, n: int | None = None) -> DataFrame:
    """City-hour rows by state, city and time (then country), optionally the first ``n``."""
    ordered = hourly.orderBy(*[F.col(c).asc_nulls_last()
                               for c in ("state", "city", "measurement_time", "country")])
    return ordered.limit(n) if n is not None else ordered


def ordered_preview(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows in a total order, for inspection (top-n, no full sort)."""
    cols = ("id", "idx_record_ts", "station", "pollutant_id", "pollutant_avg", "_stg_file_name")
    return cleaned.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def station_views(trend: DataFrame) -> dict[str, DataFrame]:
    """Column subsets the station page draws, labelled by measure name.

    ``aqi``: hour and AQI; ``pollutants``: hour and the seven measures under
    their display names; ``points``: coordinates as doubles with the AQI;
    ``table``: the whole trend newest first.
    """
    display = {"pm25_avg": "PM2.5", "pm10_avg": "PM10", "so2_avg": "SO2", "no2_avg": "NO2",
               "nh3_avg": "NH3", "co_avg": "CO", "o3_avg": "O3"}
    return {
        "aqi": trend.select("hour", "aqi"),
        "pollutants": trend.select("hour", *SCORE_MEASURES).withColumnsRenamed(display),
        "points": trend.select(F.col("latitude").cast("double").alias("lat"),
                               F.col("longitude").cast("double").alias("lon"), "aqi"),
        "table": station_recent_first(trend),
    }


def station_series(trend: DataFrame) -> DataFrame:
    """A trend as the station page's charts take it: a row for each hour and ``series``, newest hour first.

    A series is the AQI or a measure under its display name; the station's place comes as doubles.
    """
    display = {"aqi": "AQI", "pm25_avg": "PM2.5", "pm10_avg": "PM10", "so2_avg": "SO2", "no2_avg": "NO2",
               "nh3_avg": "NH3", "co_avg": "CO", "o3_avg": "O3"}
    values = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(name).alias("series"), F.col(c).cast("double").alias("value"))
                       for i, (c, name) in enumerate(display.items())))
    return (trend.select("hour", "station", F.col("latitude").cast("double").alias("latitude"),
                         F.col("longitude").cast("double").alias("longitude"), F.inline(values))
            .orderBy(F.desc("hour"), "place", "latitude", "longitude", "value").drop("place"))


def distinct_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Logged requests of one kind, each request id once (repeated log rows collapse)."""
    return requests.where(F.col("kind") == F.lit(kind)).dropDuplicates(["request_id"])


def dashboard_request_trends(requests: DataFrame, fact: DataFrame, dates: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """Trend rows of every logged station-day request, tagged with its request id.

    The requests (one small row each) are broadcast after a size check and
    joined to the star rows on names and date, so all requests are served by
    one scan of the fact table.
    """
    reqs = broadcast_if_small(distinct_requests(requests, "station_day").select(
        "request_id", F.col("state").alias("r_state"), F.col("city").alias("r_city"),
        F.col("station").alias("r_station"), F.col("selected_date").alias("r_date")))
    d = broadcast_if_small(dates.select("date_pk", "measurement_time"))
    loc = broadcast_if_small(locations.select("location_pk", *LOCATION))
    star = (fact.join(d, fact["date_fk"] == d["date_pk"], "inner")
            .join(loc, fact["location_fk"] == loc["location_pk"], "inner"))
    hit = star.join(reqs, (star["state"] == reqs["r_state"]) & (star["city"] == reqs["r_city"])
                    & (star["station"] == reqs["r_station"])
                    & (F.to_date(star["measurement_time"]) == reqs["r_date"]), "inner")
    return _trend_select(hit, extra=("request_id",))


def dashboard_request_city_hours(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """City-hour rows of every logged city-hour request (matched on city and hour)."""
    reqs = broadcast_if_small(distinct_requests(requests, "city_hour").select(
        "request_id", F.col("city").alias("r_city"), F.col("selected_hour").alias("r_hour")))
    hit = hourly.join(reqs, (hourly["city"] == reqs["r_city"])
                      & (hourly["measurement_time"] == reqs["r_hour"]), "inner")
    return hit.select("request_id", "measurement_time", "country", "state", "city",
                      "prominent_pollutant", "aqi")


def dashboard_request_station_hours(requests: DataFrame, scored: DataFrame,
                                    country: str = "India") -> DataFrame:
    """Scored station rows of every logged station-hour request."""
    reqs = broadcast_if_small(distinct_requests(requests, "station_hour").select(
        "request_id", F.col("state").alias("r_state"), F.col("city").alias("r_city"),
        F.col("station").alias("r_station"), F.col("selected_hour").alias("r_hour")))
    rows = scored.where(F.col("country") == F.lit(country))
    hit = rows.join(reqs, (rows["state"] == reqs["r_state"]) & (rows["city"] == reqs["r_city"])
                    & (rows["station"] == reqs["r_station"])
                    & (rows["measurement_time"] == reqs["r_hour"]), "inner")
    return hit.select("request_id", F.col("measurement_time").alias("idx_record_ts"), "station",
                      "latitude", "longitude", "prominent_pollutant", "aqi")
