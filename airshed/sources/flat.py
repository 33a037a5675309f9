"""The flat export of the feed: one row per record of an export file.

Each export file stands for one fetch. Its snapshot time is the ``last_update``
of its first row (``row_no`` 0); the newest file per snapshot time wins by
modification time, ties to the larger file path, and all its rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import parse_snapshot_time, strict_decimal
from airshed.operators.joins import broadcast_if_small
from airshed.schema import COORD_TYPE


def winning_exports(feed: DataFrame) -> DataFrame:
    """The newest export file of each snapshot time: ``idx_record_ts, source_file``.

    Only first rows take part, so the shuffle carries one small row per file.
    """
    return (
        feed.where(F.col("row_no") == 0)
        .select("source_file", "modified_at",
                parse_snapshot_time("last_update").alias("idx_record_ts"))
        .where(F.col("idx_record_ts").isNotNull())
        .groupBy("idx_record_ts")
        .agg(F.max_by("source_file", F.struct("modified_at", "source_file")).alias("source_file"))
    )


def flat_cleaned_readings(feed: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """The cleaned long table from flat export rows: all rows of each winning file.

    The winners (one row per snapshot time) are counted and broadcast when
    small, so the export rows themselves are never shuffled. Pass them as
    ``winners`` where they are stored already.
    """
    winners = broadcast_if_small(winning_exports(feed) if winners is None else winners)
    rows = feed.join(winners, "source_file", "inner")
    return rows.select(
        F.xxhash64(F.lit("export"), F.col("source_file")).alias("id"),
        "idx_record_ts",
        "country", "state", "city", "station",
        strict_decimal("latitude", COORD_TYPE).alias("latitude"),
        strict_decimal("longitude", COORD_TYPE).alias("longitude"),
        "pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg",
        F.col("source_file").alias("_stg_file_name"),
        F.col("modified_at").alias("_stg_file_load_ts"),
    )
