"""Native Column expressions: every scalar rule runs inside whole-stage codegen.

No Python worker is involved; each function returns a ``pyspark.sql.Column``.
"""

from airshed.functions.parsing import (
    decimal_text,
    is_decimal_text,
    is_integer_text,
    parse_snapshot_time,
    reading_value,
    round_half_up_text,
    single_json_value,
    strict_decimal,
)
from airshed.functions.calendar import calendar_parts, landing_names, measurement_date
from airshed.functions.keys import date_key, location_key, row_key, load_id
from airshed.functions.scoring import (
    DEFAULT_COLOR_BANDS,
    aqi_color,
    aqi_score,
    prominent_pollutant,
    round_half_up,
    row_maximum,
    sub_index_criteria,
)
from airshed.functions.sql_registry import register_functions

__all__ = [
    "DEFAULT_COLOR_BANDS", "aqi_color", "aqi_score", "calendar_parts", "date_key", "decimal_text",
    "is_decimal_text", "is_integer_text", "landing_names", "load_id", "location_key",
    "measurement_date", "parse_snapshot_time", "prominent_pollutant", "reading_value",
    "register_functions", "round_half_up", "round_half_up_text", "row_key", "row_maximum",
    "single_json_value", "strict_decimal", "sub_index_criteria",
]
