"""City roll-ups: hourly means, scored hours and scored days.

Means are exact decimals. The hourly mean of whole-number readings is kept at
six places, rounded half up; the daily value is the mean of the day's hourly
means (each hour weighs the same, not each station), rounded to a whole number
half away from zero, and scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import aqi_score, prominent_pollutant, sub_index_criteria
from airshed.schema import MEAN_TYPE, PLACE, SCORE_MEASURES

# Averaging decimal(p, 2) yields scale 6; the quotient is computed with far more
# digits than six before the final rounding, so the result is exact half-up.
_MEAN_INPUT = "decimal(21,2)"


def city_hour_means(rows: DataFrame, time_col: str = "measurement_time") -> DataFrame:
    """Mean of each measure per snapshot time and city, as ``decimal(16,6)``.

    Every input row counts (joined rows that multiplied count each time, and
    imputed zeros count). Each task pre-aggregates before the shuffle, so a
    city holding a large share of the rows costs one partial row per task.
    """
    means = [F.avg(F.col(m).cast(_MEAN_INPUT)).cast(MEAN_TYPE).alias(m) for m in SCORE_MEASURES]
    return rows.groupBy(F.col(time_col).alias("measurement_time"), *PLACE).agg(*means)


def city_hourly_aqi(means: DataFrame) -> DataFrame:
    """Score hourly city means; the AQI keeps the unrounded maximum.

    The prominent pollutant and the data rule read the means rounded to whole
    numbers (half away from zero); the AQI is the largest unrounded mean when
    the rule holds, else 0.
    """
    rounded = [F.round(F.col(m)) for m in SCORE_MEASURES]
    criteria = sub_index_criteria(*rounded)
    return means.select(
        "measurement_time", *PLACE, *SCORE_MEASURES,
        prominent_pollutant(*rounded).alias("prominent_pollutant"),
        aqi_score(*SCORE_MEASURES, criteria=criteria).cast(MEAN_TYPE).alias("aqi"))


def city_daily_aqi(hourly: DataFrame) -> DataFrame:
    """Rounded daily means of hourly city means, scored again."""
    daily = hourly.groupBy(F.to_date("measurement_time").alias("measurement_date"), *PLACE).agg(
        *[F.round(F.avg(m)).cast("bigint").alias(m) for m in SCORE_MEASURES])
    return daily.select(
        "measurement_date", *PLACE, *SCORE_MEASURES,
        prominent_pollutant(*SCORE_MEASURES).alias("prominent_pollutant"),
        aqi_score(*SCORE_MEASURES).cast("bigint").alias("aqi"))


def round_half_up_values(means: DataFrame) -> DataFrame:
    """Each hourly mean rounded to a whole number, halves away from zero."""
    return means.select(
        "measurement_time", *PLACE,
        *[F.round(F.col(m)).cast("bigint").alias(m.replace("_avg", "_r")) for m in SCORE_MEASURES])


def top_polluted_cities_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` cities with the highest AQI (ties by state, then city).

    A rank filter over a window: Spark applies the limit per task before the
    shuffle, so each day ships at most ``k`` rows per task.
    """
    w = Window.partitionBy("measurement_date").orderBy(
        F.col("aqi").desc(), F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last(),
        F.col("country").asc_nulls_last())
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
