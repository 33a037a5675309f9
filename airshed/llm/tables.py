"""Intermediate tables and row numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: a lost executor costs the tasks that it ran, never the
    steps before this table.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """How many partitions the session deals a shuffle to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], spread: Column,
                   value: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over the earlier rows of the same key.

    Rows of a key are ordered by a hash bucket of ``spread``, then by ``order``, so that a
    key holding a large share of all rows is summed by many tasks: each bucket sums its own
    rows, and the totals of the buckets before it (a small table) are added. ``value`` must
    not be null; ``order`` should be total within a key. ``df`` is read twice and must give
    the same rows each time.
    """
    buckets = shuffle_partitions(df)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = Window.partitionBy(*keys).orderBy("_bucket")
    totals = (dealt.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.sum("_total").over(before) - F.col("_total"))
              .drop("_total"))
    summed = dealt.withColumn("_upto", F.sum(value).over(
        within.rowsBetween(Window.unboundedPreceding, 0)) - value)
    same = [summed[k].eqNullSafe(totals[k]) for k in [*keys, "_bucket"]]
    joined = summed.join(F.broadcast(totals) if len(keys) == 0 else totals,
                         _all(same), "left")
    return joined.select(*[summed[c] for c in df.columns],
                         (summed["_upto"] + totals["_before"]).alias(name))


def _all(conditions: Sequence[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result
