"""Expanding winning documents into one row per record.

Text fields are read with ``from_json`` against a fixed all-text schema: quoted
strings come through as written and bare numbers in their JSON number form,
JSON null or a missing field is null. Only the needed fields are parsed, and
the document text is dropped before the explode, so it is not copied per
record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions import decimal_text
from airshed.schema import COORD_TYPE, RECORD_TEXT_FIELDS

LINEAGE = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5")


def flattened_records(documents: DataFrame) -> DataFrame:
    """One row per element of ``records``: ``id, idx_record_ts, position, rec`` (variant)."""
    elems = F.try_variant_get(F.parse_json("body"), "$.records", "array<variant>")
    return (documents.select("id", "idx_record_ts", F.posexplode(elems).alias("position", "rec"))
            .select("id", "idx_record_ts", F.col("position").cast("int"), "rec"))


def record_texts(documents: DataFrame, keep: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per element of ``records``: columns ``keep``, ``position`` and the text of each field in ``names``.

    Elements are cut out first and read one by one, so an element that is not an
    object (its fields are null) never costs the document its other records.
    """
    elements = F.from_json("body", "records array<string>")["records"]
    fields = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return (documents.select(*keep, F.posexplode(elements).alias("position", "_element"))
            .select(*keep, "position", "_element", F.from_json("_element", fields).alias("_record"))
            .select(*keep, "position", *[_field_text(name).alias(name) for name in names]))


def _field_text(name: str) -> Column:
    """Text of a record's field; an object or array gives null, text that only looks like one stays."""
    text = F.col(f"_record.{name}")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("_element"), f"$.{name}", "variant"))
    nested = text.rlike(r"^[\[{]") & (F.coalesce(kind, F.lit("")) != "STRING")
    return F.when(nested, F.lit(None).cast("string")).otherwise(text)


def typed_readings(documents: DataFrame, keep_position: bool = True) -> DataFrame:
    """Typed record fields of winning documents, with the file's audit columns.

    Coordinates become ``decimal(12,7)`` rounded half up; text that is not a
    number fails the job. Every row of one file shares its id, snapshot time
    (from the first record) and lineage.
    """
    carried = [c for c in ("_copy_data_ts",) if c in documents.columns]
    texts = record_texts(documents, ["id", "idx_record_ts", *LINEAGE, *carried], RECORD_TEXT_FIELDS)
    cols = [
        "id", "idx_record_ts",
        *([F.col("position").cast("int").alias("position")] if keep_position else []),
        "country", "state", "city", "station",
        decimal_text("latitude", COORD_TYPE).alias("latitude"),
        decimal_text("longitude", COORD_TYPE).alias("longitude"),
        "pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg",
        *LINEAGE, *carried,
    ]
    return texts.select(*cols)


def cleaned_readings(documents: DataFrame) -> DataFrame:
    """The cleaned long table: typed rows of winning documents, without the position."""
    return typed_readings(documents, keep_position=False)
