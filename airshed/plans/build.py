"""Building the derived layers from the raw table, for all dates or some.

Each step writes its table and the next step reads it back, so every stage
starts from stored files (no long lineage to recompute after a lost
executor) and reads only the partitions of the dates being built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import location_key
from airshed.operators.dedup import winning_documents
from airshed.operators.flatten import cleaned_readings
from airshed.operators.model import (
    DATE_DIM_COLUMNS, FACT_COLUMNS, aqi_fact_table, date_dimension, location_dimension, star_join,
)
from airshed.operators.rollups import city_daily_aqi, city_hour_means, city_hourly_aqi
from airshed.operators.transform import transformed_readings
from airshed.plans.layers import DATE_PART, Layers
from airshed.plans.versions import Build, current_version
from airshed.schema import LOCATION
from airshed.sources.raw import raw_table

CITY_DAY_SCHEMA = """measurement_date date, country string, state string, city string, pm25_avg bigint,
    pm10_avg bigint, so2_avg bigint, no2_avg bigint, nh3_avg bigint, co_avg bigint, o3_avg bigint,
    prominent_pollutant string, aqi bigint"""

STAGES = {"cleaned": "cleaned", "transformed": "transformed", "all": "city_day"}  # and the last table of each


def _with_date(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DATE_PART, F.to_date(ts))


def _count_locations(build: Build) -> DataFrame:
    """How many dates hold each location: ``before`` the build and now (``n_dates``), and ``here``, among the build's dates.

    Only the build's own dates are read, in their old and new form. What they no longer hold is taken off the
    stored counts, what they hold now is added.
    """
    def rows(df: DataFrame, **values) -> DataFrame:
        return df.select(*LOCATION, *(F.lit(v).cast("long").alias(k) if isinstance(v, int) else F.col(v).alias(k)
                                      for k, v in values.items()))

    every = rows(build.new.read("location_days", build.dates), before=0, gone=0, here=1)
    if build.old and build.dates is not None:
        every = (every.union(rows(build.old.read("location_days", build.dates), before=0, gone=1, here=0))
                 .union(rows(build.old.read("location_counts"), before="n_dates", gone=0, here=0)))
    summed = every.groupBy(*LOCATION).agg(*(F.sum(c).alias(c) for c in ("before", "gone", "here")))
    return summed.withColumn("n_dates", F.col("before") - F.col("gone") + F.col("here"))


def changed_location_dates(build: Build, counted: DataFrame) -> list:
    """Other dates whose facts join a location key whose location rows just changed.

    A location key covers every station at its coordinates, so adding or
    removing one location row changes the joined rows of every date with a
    fact under that key. Dates are looked for only if such a key has any beyond the build's own.
    """
    changed = (counted.groupBy(location_key("latitude", "longitude").alias("location_pk"))
               .agg(F.max((F.col("before") > 0) != (F.col("n_dates") > 0)).alias("changed"),
                    F.sum(F.col("n_dates") - F.col("here")).alias("elsewhere"))
               .where("changed AND elsewhere > 0").select("location_pk"))
    if changed.isEmpty():
        return []
    days = (build.new.read("location_days").withColumn("location_pk", location_key("latitude", "longitude"))
            .join(changed, "location_pk", "left_semi").select(DATE_PART).distinct())
    return sorted(r[DATE_PART] for r in days.collect())


def refresh_layers(spark: SparkSession, layers: Layers, dates=None, through: str = "all") -> list:
    """Rebuild the derived tables for ``dates`` (all dates when None, or when nothing was built yet).

    ``through`` stops after the cleaned or transformed table. With ``dates``
    only those dates are rebuilt, and the city roll-ups also for every date
    whose location keys changed. Readers see the old tables until all are done, then the new ones. A
    refresh that stops leaves the old ones, and can run again. Without a valid document every table is
    empty. Returns the dates whose roll-ups were rebuilt.
    """
    if through not in STAGES:
        raise ValueError(f"through must be one of {tuple(STAGES)}")
    current = current_version(spark, layers)
    if current is None or STAGES[through] not in current.tables:
        dates = None
    build = Build(spark, layers, dates)
    raw = raw_table(spark, layers.raw, with_body=True)
    if dates is not None:
        raw = raw.where(F.col("snapshot_date").isin(list(dates)))
    build.write("cleaned", _with_date(cleaned_readings(winning_documents(raw)), "idx_record_ts"))
    if through == "cleaned":
        build.publish()
        return []

    cleaned = build.new.read("cleaned", dates).drop(DATE_PART)
    build.write("transformed", _with_date(transformed_readings(cleaned), "idx_record_ts"))
    if through == "transformed":
        build.publish()
        return []

    wide = build.new.read("transformed", dates).drop(DATE_PART)
    build.write("date_dim", _with_date(date_dimension(wide), "measurement_time"))
    build.write("location_days", _with_date(wide, "idx_record_ts").select(*LOCATION, DATE_PART).distinct())
    build.write("fact", aqi_fact_table(wide, with_date=True))

    counted = _count_locations(build)
    build.write("location_counts", counted.where("n_dates > 0").select(*LOCATION, "n_dates"))
    build.write("location_dim", location_dimension(build.new.read("location_counts")))
    rollup_dates = None if dates is None else sorted(set(dates) | set(changed_location_dates(build, counted)))

    fact = build.new.read("fact", rollup_dates).select(*FACT_COLUMNS)
    day_dim = build.new.read("date_dim", rollup_dates).select(*DATE_DIM_COLUMNS)
    hourly = city_hourly_aqi(city_hour_means(star_join(fact, day_dim, build.new.read("location_dim"))))
    build.write("city_hour", _with_date(hourly, "measurement_time"), rollup_dates)
    build.write("city_day", city_daily_aqi(build.new.read("city_hour", rollup_dates).drop(DATE_PART)), rollup_dates)
    build.publish()
    return rollup_dates if rollup_dates is not None else []


def read_layer(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    """A derived table in its newest version, without its storage partition column."""
    return current_version(spark, layers).read(name).drop(DATE_PART)


def city_day_table(spark: SparkSession, layers: Layers) -> DataFrame:
    """The stored city-day table with its date as a column; no rows if nothing was built yet."""
    version = current_version(spark, layers)
    df = version.read("city_day") if version else spark.createDataFrame([], CITY_DAY_SCHEMA)
    cols = ["measurement_date", "country", "state", "city", "pm25_avg", "pm10_avg", "so2_avg",
            "no2_avg", "nh3_avg", "co_avg", "o3_avg", "prominent_pollutant", "aqi"]
    return df.select(*cols)
