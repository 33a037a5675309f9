"""Shared pieces of the named jobs: the flat-export model and default selections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import location_key
from airshed.operators.joins import broadcast_if_small
from airshed.operators.model import (
    aqi_fact_table, date_dimension, location_dimension, scored_readings, star_join,
)
from airshed.operators.rollups import city_daily_aqi, city_hour_means, city_hourly_aqi
from airshed.operators.transform import (
    imputed_readings, pollutant_pivot, state_normalization, transformed_readings,
)
from airshed.session import checkpointed, new_work_dir
from airshed.sources.flat import flat_cleaned_readings, winning_exports
from airshed.sources.tables import read_table

DEFAULT_COUNTRY = "India"


class FlatModel:
    """Every layer built lazily from the flat export rows of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_records")

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dashboard_requests")

    @cached_property
    def winners(self) -> DataFrame:
        """The file kept for each snapshot time, stored once: all layers start from it."""
        return checkpointed(winning_exports(self.feed))

    @cached_property
    def cleaned(self) -> DataFrame:
        return flat_cleaned_readings(self.feed, self.winners)

    @cached_property
    def pivot(self) -> DataFrame:
        return pollutant_pivot(self.cleaned)

    @cached_property
    def imputed(self) -> DataFrame:
        return imputed_readings(self.pivot)

    @cached_property
    def wide(self) -> DataFrame:
        """The wide table, checkpointed to the shared folder.

        The fact table and the scored rows read it; the checkpoint cuts the
        lineage so the export is cleaned and pivoted once.
        """
        return checkpointed(state_normalization(self.imputed))

    def wide_rows(self, chosen: Column, locations: DataFrame | None = None) -> DataFrame:
        """The wide rows of some readings, chosen before they are pivoted.

        ``chosen`` tests columns that a wide row shares with its readings, states as the export spells them;
        ``locations`` (rows of the location dimension) keeps readings at their coordinates.
        """
        rows = self.cleaned.where(chosen)
        if locations is not None:
            keys = broadcast_if_small(locations.select("location_pk").distinct())
            rows = rows.join(keys, location_key("latitude", "longitude") == keys["location_pk"], "left_semi")
        return transformed_readings(rows)

    @cached_property
    def dates(self) -> DataFrame:
        """The date dimension, from the first rows of the files that were kept."""
        return date_dimension(self.winners)

    @cached_property
    def locations(self) -> DataFrame:
        """The location dimension: every reading's place, whatever it measured. It is small, and stored once."""
        return checkpointed(location_dimension(state_normalization(self.cleaned)))

    @cached_property
    def visits(self) -> DataFrame:
        """Each location at each snapshot time that has its coordinates, as in ``star`` but without measures."""
        seen = self.cleaned.select(F.col("idx_record_ts").alias("measurement_time"),
                                   location_key("latitude", "longitude").alias("location_pk")).distinct()
        return seen.join(broadcast_if_small(self.locations), "location_pk")

    @cached_property
    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Both dimensions read off the wide table, for jobs that build it anyway."""
        return date_dimension(self.wide), location_dimension(self.wide)

    @cached_property
    def fact(self) -> DataFrame:
        return aqi_fact_table(self.wide)

    @cached_property
    def scored(self) -> DataFrame:
        return scored_readings(self.wide)

    @cached_property
    def star(self) -> DataFrame:
        return star_join(self.fact, *self.dimensions)

    @cached_property
    def means(self) -> DataFrame:
        return city_hour_means(self.star)

    @cached_property
    def hourly(self) -> DataFrame:
        return city_hourly_aqi(self.means)

    @cached_property
    def daily(self) -> DataFrame:
        return city_daily_aqi(self.hourly)


def stored_result(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written as a table of job ``name``'s run folder, partitioned by ``parts``, and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def busiest_selection(requests: DataFrame, kind: str, cols: tuple[str, ...],
                      served: DataFrame | None = None) -> dict | None:
    """The most often requested selection of one kind (ties by the columns' order).

    Used as the default parameters of single-selection jobs: serve the
    dashboard's busiest drill-down. With ``served`` (a DataFrame with the same
    columns), only selections it contains count, so the pick has data.
    Returns None when no request qualifies.
    """
    named = F.lit(True)
    for c in cols:
        named = named & F.col(c).isNotNull()
    reqs = requests.where(F.col("kind") == F.lit(kind)).dropDuplicates(["request_id"]).where(named)
    if served is not None:
        reqs = reqs.join(served.select(*cols).distinct(), list(cols), "left_semi")
    picked = (reqs
              .groupBy(*cols).count()
              .orderBy(F.col("count").desc(), *[F.col(c).asc() for c in cols])
              .first())
    return None if picked is None else {c: picked[c] for c in cols}
