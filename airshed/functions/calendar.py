"""Calendar parts of snapshot times and Indian-time landing names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of Indian Standard Time from UTC, in microseconds (05:30, no daylight saving).
IST_OFFSET_MICROS = (5 * 3600 + 30 * 60) * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, quarter, day of month and hour of a zone-free timestamp.

    ``aqi_hour`` is the date dimension's hour, running 1 to 24.
    """
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "quarter": F.quarter(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "aqi_hour": F.hour(t) + F.lit(1),
    }


def ntz_literal(ts: dt.datetime) -> Column:
    """A wall-clock datetime as a ``timestamp_ntz`` literal, independent of any time zone.

    Built from its text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def measurement_date(ts) -> Column:
    """Wall-clock calendar date of a zone-free timestamp."""
    return F.to_date(_col(ts))


def indian_wall_clock(instant) -> Column:
    """An instant as Indian wall-clock time (timestamp_ntz), whatever the session zone."""
    micros = F.unix_micros(_col(instant)) + F.lit(IST_OFFSET_MICROS)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def landing_names(instant, country_folder: str = "india",
                  prefix: str = "air_quality_data_") -> dict[str, Column]:
    """Landing folder and file names of a fetch, from its fetch instant.

    Folder ``<country>/<yyyy_MM_dd>/`` and file ``<prefix><yyyy_MM_dd_HH_mm_ss>.json``
    in Indian time; the landed object carries ``.gz``. Fractions of a second are
    dropped by the format.
    """
    local = indian_wall_clock(instant)
    folder = F.concat(F.lit(f"{country_folder}/"), F.date_format(local, "yyyy_MM_dd"), F.lit("/"))
    file_name = F.concat(F.lit(prefix), F.date_format(local, "yyyy_MM_dd_HH_mm_ss"), F.lit(".json"))
    return {
        "local_time": local,
        "folder": folder,
        "file_name": file_name,
        "landed_name": F.concat(folder, file_name, F.lit(".gz")),
    }
