"""Station values estimated from the stations around them at the same hour."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import is_decimal_text
from airshed.operators.joins import broadcast_if_small
from airshed.operators.transform import station_identity
from airshed.schema import COORDS, LABEL_TO_MEASURE, STATION, WIDE_KEYS

EARTH_KM = 6371.0
RADIUS_KM = 50.0
LEAST_KM = 0.1  # closer stations count as this far away


def near_places(places: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """All pairs of ``places`` (``latitude``, ``longitude``) within ``radius_km``, each place with itself too.

    Columns ``latitude``, ``longitude``, ``near_latitude``, ``near_longitude``, ``km`` along the surface. Places are
    put into cubes with edges of ``radius_km``, so that only those in touching cubes are compared, at the poles and
    the date line as anywhere.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be above 0")
    lat, lon = (F.radians(F.col(c).cast("double")) for c in COORDS)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = (places.dropna(subset=list(COORDS)).select(*COORDS).distinct()
              .select(*COORDS, *((EARTH_KM * v).alias(k) for k, v in axes.items())))
    cubes = [F.floor(F.col(k) / radius_km) for k in axes]
    here = points.select("*", *(c.alias(f"cube_{k}") for k, c in zip(axes, cubes, strict=True)))
    around = points.select(*(F.col(c).alias(f"near_{c}") for c in points.columns),
                           *(c.alias(f"cube_{k}") for k, c in zip(axes, cubes, strict=True)))
    for k in axes:
        cube = F.col(f"cube_{k}")
        around = around.withColumn(f"cube_{k}", F.explode(F.array(cube - 1, cube, cube + 1)))
    straight = F.sqrt(sum(((F.col(k) - F.col(f"near_{k}")) ** 2 for k in axes), F.lit(0.0)))
    km = 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))
    return (here.join(around, [f"cube_{k}" for k in axes]).withColumn("km", km).where(F.col("km") <= radius_km)
            .select(*COORDS, *(f"near_{c}" for c in COORDS), "km"))


def nearby_station_estimates(pivoted: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Every value of ``pivoted`` beside its estimate from other stations within ``radius_km`` at the same hour.

    The estimate is their mean, weighted by 1 / distance squared. A value that isn't a number is null and helps no
    estimate. ``pivoted`` (see ``pollutant_pivot``) is read three times, so pass a stored table.
    """
    measures = list(LABEL_TO_MEASURE.values())
    rows = pivoted.select(*WIDE_KEYS, *(F.when(is_decimal_text(m), F.col(m).try_cast("double")).alias(m) for m in measures))
    others = rows.dropna(subset=list(COORDS)).select(
        "idx_record_ts", *(F.col(c).alias(f"near_{c}") for c in (*COORDS, *measures)),
        F.array(*station_identity()).alias("near_station"))
    places = broadcast_if_small(near_places(rows, radius_km))
    met = (rows.withColumn("own_station", F.array(*station_identity()))
           .join(places, list(COORDS), "left")
           .join(others, ["idx_record_ts", *(f"near_{c}" for c in COORDS)], "left"))
    same = functools.reduce(operator.and_, (
        F.get("own_station", F.lit(i)).eqNullSafe(F.get("near_station", F.lit(i))) for i in range(len(STATION))))
    km = F.greatest("km", F.lit(LEAST_KM))

    def from_others(measure: str) -> list:
        value = F.when(F.col("near_station").isNotNull() & ~same, F.col(f"near_{measure}"))
        return [F.count(value).alias(f"{measure}_n"), F.min(F.when(value.isNotNull(), km)).alias(f"{measure}_km"),
                (F.sum(value / km ** 2) / F.sum(F.when(value.isNotNull(), 1 / km ** 2))).alias(f"{measure}_estimate")]

    found = met.groupBy(*WIDE_KEYS, *measures).agg(*(c for m in measures for c in from_others(m)))
    values = F.array(*(F.struct(
        F.lit(label).alias("pollutant"), F.col(m).alias("value"), F.col(f"{m}_n").alias("neighbours"),
        F.col(f"{m}_km").alias("nearest_km"), F.col(f"{m}_estimate").alias("estimate")) for label, m in LABEL_TO_MEASURE.items()))
    return found.select(*WIDE_KEYS, F.inline(values))
