"""Whole-file deduplication: one winning file per snapshot time.

Among valid files with equal ``idx_record_ts`` the winner has the latest
``_stg_file_load_ts``; ties go to the larger file name, then the larger digest.
The choice is by file, not by station, and content plays no part: a late
upload of an older fetch wins if it was modified later. All ranking runs on
narrow per-file columns; document bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import broadcast_if_small
from airshed.operators.ranking import balanced_row_number

FILE_ORDER = ("_stg_file_load_ts", "_stg_file_name", "_stg_file_md5")
FILE_COLUMNS = ("id", "idx_record_ts", "record_count", "json_version",
                "_stg_file_name", "_stg_file_load_ts", "_stg_file_md5")


def ranked_files(raw: DataFrame) -> DataFrame:
    """Per-file rows with ``latest_file_rank`` (1 = winner) and the winner's name and digest.

    Ranks come from a balanced row number, so a snapshot time with a huge
    number of files (a feed repeating one hour) is ranked by many tasks. The
    winner of each time is a pre-aggregated ``max_by`` joined back by time.
    """
    files = (raw.select(*FILE_COLUMNS, "_copy_data_ts")
             .where(F.col("idx_record_ts").isNotNull()))
    ranked = balanced_row_number(files, "idx_record_ts", [F.col(c).desc() for c in FILE_ORDER],
                                 out="latest_file_rank")
    winners = (files.groupBy("idx_record_ts")
               .agg(F.max_by(F.struct(F.col("_stg_file_name").alias("winner_file_name"),
                                      F.col("_stg_file_md5").alias("winner_file_md5")),
                             F.struct(*FILE_ORDER)).alias("w"))
               .select("idx_record_ts", "w.winner_file_name", "w.winner_file_md5"))
    return ranked.join(broadcast_if_small(winners), "idx_record_ts", "inner")


def file_rank_audit(raw: DataFrame, n: int | None = 10) -> DataFrame:
    """Every file with its rank among files of its snapshot time, latest times first.

    Returns the ``n`` rows with the latest ``idx_record_ts`` (ties by rank), or
    all rows in that order when ``n`` is None.
    """
    ranked = ranked_files(raw).select(
        "idx_record_ts", "record_count", "json_version", "_stg_file_name", "_stg_file_load_ts",
        "_stg_file_md5", "_copy_data_ts", F.col("latest_file_rank").cast("int"))
    ordered = ranked.orderBy(F.col("idx_record_ts").desc(), F.col("latest_file_rank").asc())
    return ordered.limit(n) if n is not None else ordered


def latest_snapshot_files(raw: DataFrame) -> DataFrame:
    """The winning file of each snapshot time, with its header and lineage columns.

    Written as an aggregate (``max_by`` over the ordering tuple), so each task
    pre-aggregates before the shuffle and a busy snapshot time costs one row.
    """
    ordering = F.struct(*FILE_ORDER)
    best = F.max_by(F.struct(*FILE_COLUMNS), ordering)
    return (raw.select(*FILE_COLUMNS)
            .where(F.col("idx_record_ts").isNotNull())
            .groupBy("idx_record_ts").agg(best.alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) for c in FILE_COLUMNS]))


def winning_documents(raw_with_body: DataFrame) -> DataFrame:
    """Raw rows (with their document text) of winning files only.

    The winners are one narrow row per snapshot time, broadcast after a size
    check, so the documents are filtered where they are read.
    """
    winners = broadcast_if_small(latest_snapshot_files(raw_with_body).select("id"))
    return raw_with_body.join(winners, "id", "left_semi")


def superseded_file_report(raw: DataFrame) -> DataFrame:
    """Valid files that lost to a newer file of the same snapshot time."""
    ranked = ranked_files(raw)
    return ranked.where(F.col("latest_file_rank") >= 2).select(
        "_stg_file_name", "idx_record_ts", "_stg_file_load_ts",
        "winner_file_name",
        (F.col("_stg_file_md5") == F.col("winner_file_md5")).alias("same_content"),
        F.col("latest_file_rank").cast("int").alias("rank"))


def keep_latest_file(readings: DataFrame, time_col: str, file_col: str,
                     order_cols: tuple[str, ...]) -> DataFrame:
    """All rows of the newest file per snapshot time, for long rows that name their file.

    ``order_cols`` rank files (largest wins, then the larger ``file_col``). The
    winners are computed on distinct per-file rows and joined back by file.
    Rows without a snapshot time belong to no snapshot and are dropped.
    """
    readings = readings.where(F.col(time_col).isNotNull())
    files = readings.select(time_col, file_col, *order_cols).distinct()
    winners = (files.groupBy(time_col)
               .agg(F.max_by(file_col, F.struct(*order_cols, file_col)).alias(file_col))
               .select(file_col))
    return readings.join(broadcast_if_small(winners), file_col, "left_semi")
