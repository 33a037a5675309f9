"""Scoring functions callable by name from SQL text.

``register_functions`` creates session-scoped SQL functions whose bodies are
plain SQL expressions, so queries that call them stay inside whole-stage
codegen. Arguments are declared as whole numbers: a fractional mean passed in
is rounded half up on entry, as the scoring rule reads whole readings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_ARGS = ", ".join(f"{n} DECIMAL(38,0)" for n in ("pm25", "pm10", "so2", "no2", "nh3", "co", "o3"))
_Z = {n: f"coalesce({n}, 0)" for n in ("pm25", "pm10", "so2", "no2", "nh3", "co", "o3")}
_TOP = "greatest(" + ", ".join(_Z.values()) + ")"

PROMINENT_POLLUTANT_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION prominent_pollutant({_ARGS})
RETURNS STRING
RETURN CASE
  WHEN {_Z['pm25']} = {_TOP} THEN 'PM25'
  WHEN {_Z['pm10']} = {_TOP} THEN 'PM10'
  WHEN {_Z['so2']} = {_TOP} THEN 'SO2'
  WHEN {_Z['no2']} = {_TOP} THEN 'NO2'
  WHEN {_Z['nh3']} = {_TOP} THEN 'NH3'
  WHEN {_Z['co']} = {_TOP} THEN 'CO'
  ELSE 'O3' END
"""

_GASES = " + ".join(f"CASE WHEN {_Z[n]} != 0 THEN 1 ELSE 0 END" for n in ("so2", "no2", "nh3", "co", "o3"))
THREE_SUB_INDEX_CRITERIA_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION three_sub_index_criteria({_ARGS})
RETURNS INT
RETURN CAST((CASE WHEN {_Z['pm25']} > 0 OR {_Z['pm10']} > 0 THEN 1 ELSE 0 END)
            + least(2, {_GASES}) AS INT)
"""

GET_VALUE_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION get_value(input_value STRING)
RETURNS BIGINT
RETURN CASE
  WHEN input_value IS NULL OR input_value = 'NA' THEN CAST(0 AS BIGINT)
  WHEN input_value RLIKE '^[+-]?[0-9]+(\\.[0-9]+)?\\z'
    THEN (CASE WHEN startswith(input_value, '-') THEN -1 ELSE 1 END)
         * (CAST(substring_index(regexp_replace(input_value, '^[+-]', ''), '.', 1) AS BIGINT)
            + CASE WHEN regexp_extract(input_value, '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END)
  ELSE CAST(raise_error(concat('reading is not a number: ', input_value)) AS BIGINT) END
"""


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``prominent_pollutant``, ``three_sub_index_criteria`` and ``get_value``."""
    for statement in (PROMINENT_POLLUTANT_SQL, THREE_SUB_INDEX_CRITERIA_SQL, GET_VALUE_SQL):
        spark.sql(statement)
    return ["prominent_pollutant", "three_sub_index_criteria", "get_value"]
