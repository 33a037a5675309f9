"""Landing area: one gzip-compressed JSON file per fetched snapshot.

Files land under ``<root>/india/<yyyy_MM_dd>/air_quality_data_<yyyy_MM_dd_HH_mm_ss>.json.gz``,
named by the fetch instant in Indian time. Every task writes the documents of
its own partition, so landing scales with the cluster; the file system is
reached through ``pyarrow.fs`` (local, HDFS or object stores).

Next to the files, ``<root>/_landing_log`` keeps one row per landed file with
its upload time at microsecond precision. File systems report modification
times in milliseconds, so loaders take the exact upload time from this log.
The log row is written before the file, so any visible file has its row.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import landing_names
from airshed.session import checkpointed, few_documents_at_once

LANDING_LOG = "_landing_log"
LANDED_GLOB = "*.json.gz"


def landing_file_names(snapshots: DataFrame) -> DataFrame:
    """Landing folder and names of each fetch: ``run_id, local_time, folder, file_name, landed_name``."""
    names = landing_names("fetched_at")
    return snapshots.select("run_id", *[c.alias(k) for k, c in names.items()])


def landing_manifest(snapshots: DataFrame) -> DataFrame:
    """What landing writes for each snapshot row, computed without touching files."""
    return snapshots.select(
        "run_id",
        landing_names("fetched_at")["landed_name"].alias("file_name"),
        "uploaded_at",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )


def landing_day(file_name) -> F.Column:
    """The dated folder (``yyyy_MM_dd``) of a landed name; the landing log's partition."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.split(col, "/").getItem(1)


def _write_documents(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(root)
        local = isinstance(filesystem, pafs.LocalFileSystem)
        for batch in batches:
            sizes = []
            names, uploads = batch["file_name"].to_pylist(), batch["uploaded_us"].to_pylist()
            for name, body, uploaded in zip(names, batch["body"], uploads, strict=True):
                data = gzip.compress(body.as_buffer(), compresslevel=6, mtime=0)
                final = f"{base}/{name}"
                folder, leaf = final.rsplit("/", 1)
                filesystem.create_dir(folder, recursive=True)
                temp = f"{folder}/.{leaf}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp, compression=None) as out:
                    out.write(data)
                filesystem.move(temp, final)
                if local and uploaded is not None:
                    os.utime(final, ns=(uploaded * 1000, uploaded * 1000))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch["file_name"], pa.array(sizes, pa.int64())],
                                             ["file_name", "compressed_bytes"])

    return write


def snapshot_landing(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Land every snapshot document as one gzip file; return the rows describing them.

    Output: ``run_id, file_name, uploaded_at, body_bytes``. The compressed bytes
    are deterministic (no time in the gzip header), and a file is written under
    a hidden temporary name and then moved into place, so a retried task or a
    repeated landing replaces the same files with identical content. A task
    holds a few documents at a time, however many it lands.
    """
    docs = snapshots.select(landing_names("fetched_at")["landed_name"].alias("file_name"), "body",
                            F.unix_micros("uploaded_at").alias("uploaded_us"))
    with few_documents_at_once(spark):
        manifest = checkpointed(landing_manifest(snapshots))
        (manifest.withColumn("landing_day", landing_day("file_name"))
         .write.mode("append").partitionBy("landing_day").parquet(f"{root}/{LANDING_LOG}"))
        (docs.mapInArrow(_write_documents(root), "file_name string, compressed_bytes long")
             .write.format("noop").mode("overwrite").save())
    return manifest


def landing_log(spark: SparkSession, root: str, days=None) -> DataFrame | None:
    """Run id and exact upload time of each landed file, or None without a log.

    ``days`` (landing folder names) prunes the log to those partitions. A name
    landed more than once keeps its latest upload.
    """
    try:
        log = spark.read.parquet(f"{root}/{LANDING_LOG}")
    except AnalysisException:
        return None
    if days is not None:
        log = log.where(F.col("landing_day").isin(list(days)))
    return log.groupBy("file_name").agg(
        F.max_by("run_id", "uploaded_at").alias("run_id"),
        F.max("uploaded_at").alias("uploaded_at"))


def landed_relative_path(path_col) -> F.Column:
    """Path of a landed file relative to the landing root (country/date/file)."""
    return F.regexp_extract(path_col, r"([^/]+/[^/]+/[^/]+)$", 1)


def snapshot_file_inventory(spark: SparkSession, root: str, glob: str = LANDED_GLOB) -> DataFrame:
    """Landed files below ``root`` matching ``glob``: ``path, length, modification_time``.

    Uses the binary file source with the content column pruned, so only file
    listings are read. The time is the exact upload time of the landing log, and
    the file system's only for files without an entry there.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob)
             .load(root))
    listed = files.select(
        landed_relative_path(F.col("path")).alias("path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )
    log = landing_log(spark, root)
    if log is None:
        return listed
    uploads = log.select(F.col("file_name").alias("path"), "uploaded_at")
    return listed.join(uploads, "path", "left").select(
        "path", "length", F.coalesce("uploaded_at", "modification_time").alias("modification_time"))
