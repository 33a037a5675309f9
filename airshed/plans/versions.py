"""Versions of the derived tables, so that readers never see a build half done.

A build writes new folders beside the ones in use. Dates that it doesn't touch keep their folders.
When all tables are written, one small file lists the folders of every table, and readers take the
newest list. A build that stops earlier leaves nothing but folders that no list names.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.plans.layers import DATE_PART, Layers

BUILD_PART = "build"


@dataclass
class TableFiles:
    """Where the rows of one table lie.

    ``days`` has, for each build, the dates that still come from it; ``written`` how many dates it wrote.
    ``whole`` is the build of a table that isn't kept by date.
    """

    schema: dict
    days: dict[str, list[str]] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    whole: str | None = None


@dataclass
class Version:
    """One consistent set of tables. It stays readable while newer ones are built."""

    spark: SparkSession
    layers: Layers
    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)

    def read(self, name: str, dates: Collection[dt.date] | None = None) -> DataFrame:
        """A table, or only the files of some ``dates``. Tables kept by date have the column ``measurement_date``."""
        files, root = self.tables[name], self.layers.path(name)
        schema = T.StructType.fromJson(files.schema)
        wanted = None if dates is None else {str(day) for day in dates}
        paths = [f"{root}/{BUILD_PART}={files.whole}"] if files.whole else []
        for build, days in files.days.items():
            folder = f"{root}/{BUILD_PART}={build}"
            if wanted is None and len(days) == files.written[build]:
                paths.append(folder)
            else:
                paths += [f"{folder}/{DATE_PART}={day}" for day in days if wanted is None or day in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.names)


def current_version(spark: SparkSession, layers: Layers) -> Version | None:
    """The newest finished version; None before the first one."""
    try:
        lists = spark.read.schema("version long, tables string").parquet(layers.versions)
    except AnalysisException:
        return None
    newest = lists.agg(F.max(F.struct("version", "tables")).alias("newest")).first().newest
    if newest is None:
        return None
    return Version(spark, layers, newest.version, {k: TableFiles(**v) for k, v in json.loads(newest.tables).items()})


class Build:
    """The next version in the making. ``dates`` are the ones to replace; None replaces every table whole.

    One build runs at a time. Folders of older versions stay, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, layers: Layers, dates: Iterable[dt.date] | None = None):
        self.old = current_version(spark, layers)
        self.dates = None if dates is None else list(dates)
        self.id = uuid.uuid4().hex[:12]
        kept = self.old.tables if self.old and dates is not None else {}
        self.new = Version(spark, layers, self.old.number + 1 if self.old else 1, dict(kept))

    def write(self, name: str, df: DataFrame, dates: Iterable[dt.date] | None = None) -> None:
        """Write the rows of ``dates`` (the build's, if None) of a table; it is then read from the new version."""
        folder = f"{self.new.layers.path(name)}/{BUILD_PART}={self.id}"
        files = TableFiles(df.schema.jsonValue())
        if DATE_PART not in df.columns:
            df.write.parquet(folder)
            files.whole = self.id
        else:
            # A date's rows meet in a few tasks, which write a few files; a heavy date is split.
            df.hint("rebalance", F.col(DATE_PART)).write.partitionBy(DATE_PART).parquet(folder)
            written = self.new.spark.read.schema(df.schema).parquet(folder).select(DATE_PART).distinct().collect()
            replaced = self.dates if dates is None else list(dates)
            before = self.new.tables.get(name)
            if before and replaced is not None:
                gone = {str(day) for day in replaced}
                left = {build: [day for day in days if day not in gone] for build, days in before.days.items()}
                files.days = {build: days for build, days in left.items() if days}
                files.written = {build: before.written[build] for build in files.days}
            if written:
                files.days[self.id] = sorted(str(row[0]) for row in written)
                files.written[self.id] = len(written)
        self.new.tables[name] = files

    def publish(self) -> Version:
        """Switch readers to the new tables, all at once: the list of their folders is a single file."""
        tables = json.dumps({name: vars(files) for name, files in self.new.tables.items()})
        (self.new.spark.createDataFrame([(self.new.number, tables)], "version long, tables string").coalesce(1)
         .write.mode("append").parquet(self.new.layers.versions))
        return self.new
