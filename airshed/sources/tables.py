"""Reading the input tables of a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import DOCUMENTS_AT_ONCE, few_documents_at_once, new_work_dir

CORES_A_READER = 4  # of the cluster's cores, for each task that reads row groups of documents as they were delivered
SLICES = 4  # of a row group, whose documents are copied one slice after the other


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; columns and filters prune at the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of large texts, read from a copy in the shared work folder that has few rows in each row group.

    Spark's Parquet reader holds the texts of a whole row group, and once more those that it hands out. Files may
    have one row group for all their rows. So a few tasks, not one on every core, read the delivered files, and
    hand out a slice of each row group's texts at a time.
    """
    table = read_table(spark, data_dir, name)
    path = new_work_dir(spark, name)
    readers = max(1, spark.sparkContext.defaultParallelism // CORES_A_READER)
    slices = [table.where(F.col("_metadata.row_index") % SLICES == i) for i in range(SLICES)]
    with few_documents_at_once(spark):
        (reduce(DataFrame.union, slices).coalesce(readers)
         .write.option("parquet.block.row.count.limit", DOCUMENTS_AT_ONCE).parquet(path))
    return spark.read.schema(table.schema).parquet(path)


def temp_table(df: DataFrame, name: str, cache: bool = True) -> DataFrame:
    """Keep ``df`` for the session under ``name`` so SQL text can query it again.

    With ``cache`` the rows are computed once (memory, spilling to disk) for
    every later query of the view.
    """
    kept = df.persist() if cache else df
    kept.createOrReplaceTempView(name)
    return kept
