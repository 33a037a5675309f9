"""Balanced row numbers equal plain window row numbers, also for one huge group."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.operators.ranking import balanced_row_number


def test_balanced_row_number_matches_window(spark):
    rng = random.Random(3)
    # One group holds most rows; the rest are small, and one group key is null.
    rows = [("hot", rng.randint(0, 10_000), i) for i in range(3000)]
    rows += [(f"g{i % 40}", rng.randint(0, 50), 10_000 + i) for i in range(400)]
    rows += [(None, 5, 20_000), (None, 7, 20_001)]
    df = spark.createDataFrame(rows, "g string, v int, tie int")
    order = [F.col("v").desc(), F.col("tie").desc()]
    got = balanced_row_number(df, "g", order, out="rn", slices=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    slices = (df.repartitionByRange(7, F.col("g").asc_nulls_first(), *order)
              .where(F.col("g") == "hot").select(F.spark_partition_id()).distinct().count())
    assert slices > 1
