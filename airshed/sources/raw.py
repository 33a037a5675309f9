"""The raw layer: one row per valid landed document, with its header and lineage.

A document is valid when its body is one JSON object whose first record has a
parsable ``last_update`` (the snapshot time of every record in it), and which
declares an integer ``total`` and a ``version``. The stored table keeps the
document text next to the header columns, partitioned by snapshot date, so a
load only looks at the dates it touches; ``json_data`` is the parsed variant.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import is_integer_text, load_id, parse_snapshot_time, single_json_value
from airshed.operators.joins import broadcast_if_small
from airshed.session import DOCUMENTS_AT_ONCE

# JSON allows these characters before the opening brace of an object.
OBJECT_START = r"^[ \t\r\n]*\{"

# Reasons a landed file cannot enter the raw table, in the order they are checked.
REJECT_REASONS = ("not_json", "no_records", "bad_time", "no_total", "no_version")

RAW_COLUMNS = ("id", "idx_record_ts", "json_data", "record_count", "json_version",
               "_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")


# Columns of the stored raw table.
STORED_SCHEMA = """id bigint, idx_record_ts timestamp_ntz, record_count bigint, json_version string, n_records bigint,
    body string, _stg_file_name string, _stg_file_load_ts timestamp, _stg_file_md5 string, _copy_data_ts timestamp,
    snapshot_date date"""

HEADER_COLUMNS = ("idx_record_ts", "record_count", "json_version", "n_records")


def with_header(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the header fields of each document text and ``reject_reason``.

    ``idx_record_ts`` comes from the first record only; ``record_count`` is the
    declared ``total`` (number or text) when it is an integer; ``n_records`` is
    the actual length of the ``records`` array; ``reject_reason`` is null for a
    valid document. The fields pass through a one-row ``inline``, which keeps the
    optimizer from moving a later filter, and with it a second parse, below this step.
    """
    parsed = df.withColumn("_doc", single_json_value(F.col(body)))
    fields = parsed.select(*df.columns, F.inline(F.array(F.struct(
        (F.col("_doc").isNotNull() & F.col(body).rlike(OBJECT_START)).alias("is_object"),
        F.array_size(F.try_variant_get("_doc", "$[0].records", "array<variant>")).cast("bigint").alias("n_records"),
        F.try_variant_get("_doc", "$[0].records[0].last_update", "string").alias("_first_update"),
        F.try_variant_get("_doc", "$[0].total", "string").alias("_total"),
        F.try_variant_get("_doc", "$[0].version", "string").alias("json_version")))))
    typed = fields.withColumns({
        "idx_record_ts": parse_snapshot_time("_first_update"),
        "record_count": F.when(is_integer_text("_total"), F.col("_total").try_cast("bigint")),
    })
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.coalesce(F.col("n_records"), F.lit(0)) == 0, F.lit("no_records"))
        .when(F.col("idx_record_ts").isNull(), F.lit("bad_time"))
        .when(F.col("record_count").isNull(), F.lit("no_total"))
        .when(F.col("json_version").isNull(), F.lit("no_version"))
    )
    return typed.withColumn("reject_reason", reason).drop("_first_update", "_total")


def snapshot_header(snapshots: DataFrame) -> DataFrame:
    """Header of each fetched document: ``run_id, idx_record_ts, record_count, json_version, n_records``."""
    return with_header(snapshots).select("run_id", *HEADER_COLUMNS)


def valid_snapshots(headers: DataFrame) -> DataFrame:
    """Headers that carry a snapshot time."""
    return (headers.where(F.col("idx_record_ts").isNotNull())
            .select("run_id", "idx_record_ts", "record_count", "json_version"))


def raw_rows(scanned: DataFrame) -> DataFrame:
    """Raw-table rows of the valid documents of a scan (see ``with_lineage``)."""
    checked = with_header(scanned)
    return checked.where(F.col("reject_reason").isNull()).select(
        load_id("file_name", "file_md5").alias("id"),
        "idx_record_ts", "record_count", "json_version", "n_records", "body",
        F.col("file_name").alias("_stg_file_name"),
        F.col("file_load_ts").alias("_stg_file_load_ts"),
        F.col("file_md5").alias("_stg_file_md5"),
        F.col("copy_ts").alias("_copy_data_ts"),
        F.to_date("idx_record_ts").alias("snapshot_date"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def raw_table(spark: SparkSession, raw_path: str, with_body: bool = False) -> DataFrame:
    """The stored raw table with ``json_data`` parsed from the document text; no rows if none was loaded yet."""
    raw = _read_or_none(spark, raw_path)
    if raw is None:
        raw = spark.createDataFrame([], STORED_SCHEMA)
    cols = [c if c != "json_data" else F.parse_json("body").alias("json_data") for c in RAW_COLUMNS]
    if with_body:
        cols = cols + ["n_records", "body", "snapshot_date"]
    return raw.select(*cols)


class InvalidSnapshotError(ValueError):
    """Raised by an aborting load when any landed file is invalid."""


def raw_snapshot_load(spark: SparkSession, scanned: DataFrame, raw_path: str,
                      on_error: str = "abort", quarantine_path: str | None = None) -> list:
    """Append the valid documents of ``scanned`` to the raw table at ``raw_path``.

    ``scanned`` is a lineage-carrying scan (``with_lineage``) whose ``copy_ts``
    is one fixed load time. ``on_error='abort'`` fails without writing anything
    when any file is invalid; ``'quarantine'`` appends invalid files to
    ``quarantine_path`` and loads the rest. Files already in the table (same
    name and digest) are not loaded again; that check reads only the raw
    partitions of the snapshot dates being loaded.

    The documents are parsed twice: once into a narrow, persisted check table
    (one small row per file) that drives every decision, and once while
    writing, so document bodies are never shuffled or cached.

    Returns the snapshot dates of every valid file in the scan, loaded now or
    before: the dates whose derived tables must reflect these files. A load
    retried after a failure that already appended its rows therefore still
    names the dates to rebuild.
    """
    if on_error not in ("abort", "quarantine"):
        raise ValueError("on_error must be 'abort' or 'quarantine'")
    checked = (with_header(scanned)
               .select("run_id", "file_name", "file_md5", "file_load_ts", "reject_reason",
                       F.to_date("idx_record_ts").alias("snapshot_date"))
               .persist())
    try:
        rejected = checked.where(F.col("reject_reason").isNotNull())
        if on_error == "abort":
            bad = rejected.select("file_name", "reject_reason").limit(5).collect()
            if bad:
                listed = ", ".join(f"{r.file_name} ({r.reject_reason})" for r in bad)
                raise InvalidSnapshotError(f"invalid snapshot files, nothing loaded: {listed}")
        elif quarantine_path is not None:
            fresh = rejected.select("run_id", "file_name", F.col("file_load_ts").alias("uploaded_at"),
                                    F.col("reject_reason").alias("reason"), "file_md5")
            known = _read_or_none(spark, quarantine_path)
            if known is not None:
                fresh = fresh.join(broadcast_if_small(known.select("file_name", "file_md5")),
                                   ["file_name", "file_md5"], "left_anti")
            fresh.write.mode("append").parquet(quarantine_path)

        valid = checked.where(F.col("reject_reason").isNull()).select(
            F.col("file_name").alias("_stg_file_name"), F.col("file_md5").alias("_stg_file_md5"),
            "snapshot_date")
        dates = sorted(r.snapshot_date for r in valid.select("snapshot_date").distinct().collect())
        existing = _read_or_none(spark, raw_path)
        loaded = None
        fresh = valid
        if existing is not None and dates:
            loaded = broadcast_if_small(existing.where(F.col("snapshot_date").isin(dates))
                                        .select("_stg_file_name", "_stg_file_md5"))
            fresh = valid.join(loaded, ["_stg_file_name", "_stg_file_md5"], "left_anti")
        if dates and fresh.limit(1).count():
            rows = raw_rows(scanned)
            if loaded is not None:
                rows = rows.join(loaded, ["_stg_file_name", "_stg_file_md5"], "left_anti")
            # Readers of the documents hold one row group at most, so each has few documents.
            (rows.write.mode("append").partitionBy("snapshot_date")
             .option("parquet.block.row.count.limit", DOCUMENTS_AT_ONCE).parquet(raw_path))
        return dates
    finally:
        checked.unpersist()
