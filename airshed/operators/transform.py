"""Long readings to the wide station-hour table: pivot, impute, normalise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import reading_value
from airshed.schema import LABEL_TO_MEASURE, MISSING_MARKER, STATION, WIDE_KEYS, WIDE_MEASURES


def pollutant_pivot(readings: DataFrame, labels: Mapping[str, str] = LABEL_TO_MEASURE,
                    aggregate=F.max) -> DataFrame:
    """One row per snapshot time and location with one text column per pollutant.

    Each measure is ``aggregate`` (default ``max``, by plain string order) of the
    ``pollutant_avg`` texts carrying that exact label. Other labels add no
    measure but still make their group's row. Written as conditional aggregates
    so each task combines its rows before the shuffle.
    """
    measures = [aggregate(F.when(F.col("pollutant_id") == F.lit(label), F.col("pollutant_avg")))
                .alias(measure) for label, measure in labels.items()]
    # ``max`` over text runs as a sort-based aggregate. All rows of one file
    # share the snapshot time, so sorting on the keys alone would compare long
    # station names; a leading 64-bit hash of the same keys gives the sort a
    # distinct fixed-width prefix. It is a function of the keys, so the groups
    # do not change.
    order_key = F.xxhash64(*WIDE_KEYS).alias("_group_hash")
    wide = readings.groupBy(order_key, *WIDE_KEYS).agg(*measures).drop("_group_hash")
    ordered = [m for m in WIDE_MEASURES if m in labels.values()]
    ordered += [m for m in labels.values() if m not in ordered]
    return wide.select(*WIDE_KEYS, *ordered)


def imputed_readings(pivoted: DataFrame, fill: int = 0, marker: str = MISSING_MARKER,
                     measures=WIDE_MEASURES) -> DataFrame:
    """Missing markers and nulls become ``fill``; other texts round to whole numbers.

    A text that is not a decimal number fails the job.
    """
    return pivoted.withColumns({m: reading_value(m, fill, marker) for m in measures})


def state_normalization(df: DataFrame) -> DataFrame:
    """State names with every ``_`` replaced by a space; nothing else changes."""
    return df.withColumn("state", F.replace(F.col("state"), F.lit("_"), F.lit(" ")))


def transformed_readings(readings: DataFrame, fill: int = 0) -> DataFrame:
    """The wide station-hour table: pivot, impute and round, normalise the state."""
    return state_normalization(imputed_readings(pollutant_pivot(readings), fill))


def station_identity() -> list[Column]:
    """The names that tell stations apart: ``_`` in the state reads as a space, and spaces at either end don't count."""
    state = F.replace(F.col("state"), F.lit("_"), F.lit(" "))
    return [F.trim(state if name == "state" else F.col(name)).alias(name) for name in STATION]
