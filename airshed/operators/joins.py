"""Join helpers that keep large inputs from shuffling when the other side is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds a side must stay within to be shipped to every executor: a row count
# and the measured bytes of its values. Both stay well below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4,
    T.DateType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    """Bytes one value of the column takes: measured for text, fixed for scalars."""
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    width = _FIXED_WIDTH.get(type(field.dataType))
    if width is not None:
        return F.lit(width)
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it; otherwise return it as is.

    One pass counts the rows and sums the bytes of their values, in each task
    first; the side is broadcast only within both bounds, and
    nothing stays cached afterwards. Beyond them the plain DataFrame goes back
    to the planner, which shuffles both sides (adaptive execution may still
    switch to a broadcast from measured sizes).
    """
    row_bytes = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
    stats = (df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first())
    if stats.n <= max_rows and (stats.b or 0) <= max_bytes:
        return F.broadcast(df)
    return df
