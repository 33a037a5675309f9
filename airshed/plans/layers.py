"""Where each stored table lives, and how it is written.

Layers follow the feed's staging model: ``stage`` (raw documents and rejects),
``clean`` (long and wide readings) and ``consumption`` (star schema and city
roll-ups). Every derived table except the location dimension is partitioned
by ``measurement_date`` (the raw table by ``snapshot_date``), so a refresh
rewrites only the dates it touches and serving queries prune by date. The
folders of derived tables hold one folder for each build
(:mod:`airshed.plans.versions`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DATE_PART = "measurement_date"
# Derived tables and their folders below the root.
DERIVED = {
    "cleaned": "clean/cleaned_aqi",
    "transformed": "clean/transformed_aqi",
    "date_dim": "consumption/date_dim",
    "location_days": "consumption/location_dim_by_date",
    "location_counts": "consumption/location_counts",
    "location_dim": "consumption/location_dim",
    "fact": "consumption/aqi_fact",
    "city_hour": "consumption/aqi_city_per_hr",
    "city_day": "consumption/aqi_city_per_day",
}


@dataclass(frozen=True)
class Layers:
    """Paths of the stored tables below one root folder."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def raw(self) -> str:
        return f"{self.root}/stage/raw_aqi"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/stage/raw_aqi_rejects"

    @property
    def checked_readings(self) -> str:
        """Every reading with the rules it breaks, in the folders ``accurate=true`` and ``accurate=false``."""
        return f"{self.root}/stage/checked_readings"

    def path(self, table: str) -> str:
        """The folder of a derived table, with a folder for each build in it."""
        return f"{self.root}/{DERIVED[table]}"

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def refresh_log(self) -> str:
        return f"{self.root}/stage/refresh_log"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
