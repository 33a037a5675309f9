"""Whole-document scans of landed snapshot files, batch or streaming.

Each file is read whole (``wholetext``), decompressed by its extension, and
parsed as one JSON document. Lineage columns come from the file metadata; the
exact upload time comes from the landing log when there is one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import single_json_value
from airshed.operators.joins import broadcast_if_small
from airshed.sources.landing import LANDED_GLOB, landed_relative_path, landing_log

# The file source skips files much older than the newest one seen; uploads of
# old fetches may arrive years late, so the age limit is set beyond any backfill.
MAX_FILE_AGE = "36500d"


def read_landed_text(spark: SparkSession, root, glob: str = LANDED_GLOB) -> DataFrame:
    """Batch read of landed documents: one row per file with its text and metadata.

    ``root`` is the landing folder, or a list of landed file paths.
    """
    return (spark.read.format("text")
            .option("wholetext", "true")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(root)
            .select(F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("file_modification_time")))


def stream_landed_text(spark: SparkSession, root: str, glob: str = LANDED_GLOB,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of newly landed documents, oldest modification time first."""
    reader = (spark.readStream.format("text")
              .option("wholetext", "true")
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(root)
            .select(F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("file_modification_time")))


def with_lineage(texts: DataFrame, upload_log: DataFrame | None = None,
                 load_ts=None) -> DataFrame:
    """Add ``file_name, file_load_ts, file_md5, copy_ts`` to landed texts.

    ``file_md5`` is the hex MD5 of the decompressed body; ``copy_ts`` is the
    load time: one value fixed when the scan is defined, unless given.
    """
    named = texts.withColumn("file_name", landed_relative_path(F.col("file_path")))
    if upload_log is not None:
        # One narrow row per landed file, counted before it is broadcast, so
        # the document texts are joined where they are read.
        logged = broadcast_if_small(upload_log.select(
            "file_name", F.col("run_id"), F.col("uploaded_at").alias("_logged_upload")))
        named = named.join(logged, "file_name", "left")
        load_col = F.coalesce(F.col("_logged_upload"), F.col("file_modification_time"))
    else:
        named = named.withColumn("run_id", F.lit(None).cast("bigint"))
        load_col = F.col("file_modification_time")
    if load_ts is None:
        load_ts = datetime.now(timezone.utc)
    copy = F.lit(load_ts).cast("timestamp")
    return named.select(
        "run_id", "file_name", "body",
        load_col.alias("file_load_ts"),
        F.md5(F.col("body")).alias("file_md5"),
        copy.alias("copy_ts"),
    )


def snapshot_json_scan(spark: SparkSession, root: str, load_ts=None) -> DataFrame:
    """Landed documents parsed whole: ``file_name, json_data, file_load_ts, file_md5, copy_ts``.

    ``json_data`` is null when the body is not one valid JSON value (cut off, empty).
    """
    scanned = with_lineage(read_landed_text(spark, root), landing_log(spark, root), load_ts)
    return scanned.select("file_name", F.try_variant_get(single_json_value(F.col("body")), "$[0]", "variant").alias("json_data"),
                          "file_load_ts", "file_md5", "copy_ts")
