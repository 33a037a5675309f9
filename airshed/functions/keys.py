"""64-bit surrogate keys of the star schema and of loaded documents.

Every key hashes fixed types (timestamp micros, ``decimal(12,7)`` unscaled
values) together with explicit null flags. ``xxhash64`` skips null inputs, so
without the flags ``(null, x)`` and ``(x, null)`` would collide; with them each
key depends only on its inputs' values, not on their decimal scale, and is the
same in every run and every table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schema import COORD_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts) -> Column:
    t = _col(ts).cast("timestamp_ntz")
    return F.xxhash64(F.lit("date"), t.isNull(), t)


def location_key(latitude, longitude) -> Column:
    lat = _col(latitude).cast(COORD_TYPE)
    lon = _col(longitude).cast(COORD_TYPE)
    return F.xxhash64(F.lit("location"), lat.isNull(), lon.isNull(), lat, lon)


def row_key(ts, latitude, longitude) -> Column:
    t = _col(ts).cast("timestamp_ntz")
    lat = _col(latitude).cast(COORD_TYPE)
    lon = _col(longitude).cast(COORD_TYPE)
    return F.xxhash64(F.lit("row"), t.isNull(), lat.isNull(), lon.isNull(), t, lat, lon)


def load_id(file_name, digest) -> Column:
    """Id of a loaded document: stable for the same file name and content digest."""
    return F.xxhash64(F.lit("load"), _col(file_name), _col(digest))
