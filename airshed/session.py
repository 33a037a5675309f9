"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins by their
# measured sizes (a dimension becomes a broadcast only when it is small), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


# Documents of a megabyte or more are read and stored in groups this small, since Spark's Parquet reader
# holds up to 4096 rows of a group at once.
DOCUMENTS_AT_ONCE = 16
DOCUMENT_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": str(DOCUMENTS_AT_ONCE),
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def few_documents_at_once(spark: SparkSession) -> Iterator[None]:
    """While it lasts, tasks hold a few rows of a table at a time, so that large documents don't fill the memory.

    It works on what runs inside it, not on DataFrames that are only defined there.
    """
    before = {key: spark.conf.get(key) for key in DOCUMENT_READ_CONF}
    for key, value in DOCUMENT_READ_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables or landed files put them under this folder, which
    every executor can reach. A session in local mode that names none gets a
    fresh temporary folder (one machine holds every executor); on a cluster
    the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="airshed-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    The rows are computed once: they are persisted while the checkpoint is
    written, then released, so later reads come from the checkpoint files (and
    survive lost executors) without holding executor memory.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = kept.checkpoint(eager=True)
    kept.unpersist()
    return result


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/airshed/{name}-{uuid.uuid4().hex[:12]}"
