"""Star schema over the wide station-hour table.

Keys are computed from the rows themselves (see ``airshed.functions.keys``),
so the fact table needs no join to its dimensions. The location key hashes
only the coordinates while a location row has six columns: co-located or
renamed stations share a key, and joining the fact to the location dimension
multiplies those rows, as the dashboard's figures do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import (
    aqi_score, calendar_parts, date_key, location_key, prominent_pollutant, row_key,
)
from airshed.operators.joins import broadcast_if_small
from airshed.schema import LOCATION, SCORE_MEASURES, WIDE_MEASURES

DATE_DIM_COLUMNS = ("date_pk", "measurement_time", "aqi_year", "aqi_month", "aqi_quarter",
                    "aqi_day", "aqi_hour")
FACT_COLUMNS = ("aqi_pk", "date_fk", "location_fk", *SCORE_MEASURES, "prominent_pollutant", "aqi")


def date_dimension(wide: DataFrame, time_col: str = "idx_record_ts") -> DataFrame:
    """One row per distinct snapshot time with calendar parts and ``date_pk``."""
    times = wide.select(F.col(time_col).alias("measurement_time")).distinct()
    parts = calendar_parts("measurement_time")
    return times.select(
        date_key("measurement_time").alias("date_pk"), "measurement_time",
        parts["year"].alias("aqi_year"), parts["month"].alias("aqi_month"),
        parts["quarter"].alias("aqi_quarter"), parts["day"].alias("aqi_day"),
        parts["aqi_hour"].alias("aqi_hour"))


def location_dimension(wide: DataFrame) -> DataFrame:
    """One row per distinct six-column location, keyed by its coordinates only."""
    return (wide.select(*LOCATION).distinct()
            .select(location_key("latitude", "longitude").alias("location_pk"), *LOCATION))


def aqi_fact_table(wide: DataFrame, with_date: bool = False) -> DataFrame:
    """One row per wide row: three keys, seven measures, prominent pollutant and AQI.

    ``with_date`` adds ``measurement_date`` for storage partitioning.
    """
    m = SCORE_MEASURES
    cols = [
        row_key("idx_record_ts", "latitude", "longitude").alias("aqi_pk"),
        date_key("idx_record_ts").alias("date_fk"),
        location_key("latitude", "longitude").alias("location_fk"),
        *m,
        prominent_pollutant(*m).alias("prominent_pollutant"),
        aqi_score(*m).alias("aqi"),
    ]
    if with_date:
        cols.append(F.to_date("idx_record_ts").alias("measurement_date"))
    return wide.select(*cols)


def scored_readings(wide: DataFrame) -> DataFrame:
    """Denormalised wide rows: calendar parts, location, measures and scores."""
    parts = calendar_parts("idx_record_ts")
    m = SCORE_MEASURES
    return wide.select(
        F.col("idx_record_ts").alias("measurement_time"),
        parts["year"].alias("aqi_year"), parts["month"].alias("aqi_month"),
        parts["quarter"].alias("aqi_quarter"), parts["day"].alias("aqi_day"),
        parts["aqi_hour"].alias("aqi_hour"),
        "country", "state", "city", "station", "latitude", "longitude", *WIDE_MEASURES,
        prominent_pollutant(*m).alias("prominent_pollutant"), aqi_score(*m).alias("aqi"))


def surrogate_keys(wide: DataFrame) -> DataFrame:
    """The three hash keys of each wide row."""
    return wide.select(
        "idx_record_ts", "latitude", "longitude",
        date_key("idx_record_ts").alias("date_key"),
        location_key("latitude", "longitude").alias("location_key"),
        row_key("idx_record_ts", "latitude", "longitude").alias("row_key"))


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join of the fact table to both dimensions by their keys.

    Both dimensions are counted and broadcast when small (they grow with hours
    and stations, not with readings), so the fact side is joined where it is
    read. A fact row joins every location row sharing its key.
    """
    d = broadcast_if_small(dates.select("date_pk", "measurement_time"))
    loc = broadcast_if_small(locations.select("location_pk", *LOCATION))
    joined = (fact.join(d, fact["date_fk"] == d["date_pk"], "inner")
              .join(loc, fact["location_fk"] == loc["location_pk"], "inner"))
    return joined.select("measurement_time", *LOCATION, *SCORE_MEASURES, "prominent_pollutant", "aqi")


def location_key_collisions(locations: DataFrame, key: int | None = None) -> DataFrame:
    """Location rows whose key covers more than one row (or all rows of ``key``), with ``n_rows``.

    Row counts per key are a pre-aggregated count joined back, so one key
    covering many rows does not gather them into one task.
    """
    sizes = locations.groupBy("location_pk").agg(F.count(F.lit(1)).alias("n_rows"))
    if key is None:
        sizes = sizes.where(F.col("n_rows") > 1)
    counted = locations.join(broadcast_if_small(sizes), "location_pk", "inner")
    kept = counted.where(F.col("n_rows") > 1) if key is None else \
        counted.where(F.col("location_pk") == F.lit(key))
    return kept.select("location_pk", *LOCATION, F.col("n_rows").cast("bigint"))
