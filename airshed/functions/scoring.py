"""AQI scoring rules as native expressions.

The index is the largest of the seven measures, counted only when the data rule
holds: a particulate (PM2.5 or PM10) above zero plus at least two other
pollutants that are not zero. Otherwise the index is 0, never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schema import POLLUTANT_NAMES

# Map colour bands: (inclusive upper bound, colour), then the colour above the
# last bound. Above 400 the feed's dashboard reuses the 51-100 colour.
DEFAULT_COLOR_BANDS = (
    (50, "#00B150"),
    (100, "#96CD5D"),
    (150, "#FFFF00"),
    (200, "#FFBF00"),
    (250, "#FF0000"),
    (400, "#771A83"),
)
DEFAULT_ABOVE_COLOR = "#96CD5D"


def _cols(values: Sequence) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in values]
    if len(cols) != 7:
        raise ValueError("expected the seven measures pm25, pm10, so2, no2, nh3, co, o3")
    return cols


def round_half_up(value, scale: int = 0) -> Column:
    """Round a decimal half away from zero (``round``, not ``bround``)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c, scale)


def row_maximum(*values) -> Column:
    """Largest of the values; nulls are skipped."""
    return F.greatest(*_cols(values))


def prominent_pollutant(*values, names: Sequence[str] = POLLUTANT_NAMES) -> Column:
    """Name of the largest value, with null read as 0; ties to the first name."""
    cols = [F.coalesce(c, F.lit(0)) for c in _cols(values)]
    top = F.greatest(*cols)
    expr = F.when(cols[0] == top, F.lit(names[0]))
    for c, name in zip(cols[1:], names[1:]):
        expr = expr.when(c == top, F.lit(name))
    return expr


def sub_index_criteria(*values) -> Column:
    """0..3: one for a particulate above zero, plus non-zero gases up to two."""
    cols = [F.coalesce(c, F.lit(0)) for c in _cols(values)]
    particulate = F.when((cols[0] > 0) | (cols[1] > 0), F.lit(1)).otherwise(F.lit(0))
    gases = sum((F.when(c != 0, F.lit(1)).otherwise(F.lit(0)) for c in cols[2:]), F.lit(0))
    return (particulate + F.least(F.lit(2), gases)).cast("int")


def aqi_score(*values, criteria: Column | None = None) -> Column:
    """Largest of the values when the data rule holds, else 0.

    ``criteria`` may be computed from other (for example rounded) values than
    the ones whose maximum is taken.
    """
    cols = _cols(values)
    rule = criteria if criteria is not None else sub_index_criteria(*cols)
    top = F.greatest(*cols)
    return F.when(rule > 2, top).otherwise(F.lit(0))


def aqi_color(aqi, bands: Sequence[tuple[float, str]] = DEFAULT_COLOR_BANDS,
              above: str = DEFAULT_ABOVE_COLOR) -> Column:
    """Colour band of an AQI value; bounds are inclusive. Null stays null."""
    a = F.col(aqi) if isinstance(aqi, str) else aqi
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for bound, color in bands:
        expr = expr.when(a <= F.lit(bound), F.lit(color))
    return expr.otherwise(F.lit(above))
