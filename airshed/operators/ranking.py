"""Row numbers within groups that stay balanced when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY o)`` puts a whole group into one
task. Here rows are range-partitioned on ``(g, o)`` instead, so a group
holding a large share of all rows is split over several tasks at order
boundaries. Each task numbers its slice of each group, a small table of slice
sizes gives each slice its offset (the rows of the same group in earlier
slices), and the offset is added. No pairs of rows are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.joins import broadcast_if_small
from airshed.session import checkpointed


def balanced_row_number(df: DataFrame, group: str, order: Sequence[Column],
                        out: str = "row_number", slices: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``group`` by ``order``.

    ``order`` must make rows of a group totally ordered (ties between exactly
    equal rows are harmless). ``slices`` defaults to the session's shuffle
    partition count. The range-partitioned rows are checkpointed to the
    shared folder so slice ids stay fixed while offsets are joined back.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.repartitionByRange(n, F.col(group).asc_nulls_first(), *order)
             .withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy("_slice", group).orderBy(*order)
    numbered = checkpointed(keyed.withColumn("_local", F.row_number().over(local)))
    sizes = numbered.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    offsets = broadcast_if_small(offsets.select(F.col("_slice").alias("_o_slice"),
                                                F.col(group).alias("_o_group"), "_offset"))
    joined = numbered.join(offsets, (numbered["_slice"] == offsets["_o_slice"])
                           & numbered[group].eqNullSafe(offsets["_o_group"]), "left")
    return (joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_slice", "_local", "_offset", "_o_slice", "_o_group"))
