"""Landing, scanning and loading rules on small made-up documents."""

import datetime as dt
import gzip
import json
import os
import subprocess
import sys

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airshed.plans.incremental import land_and_load
from airshed.plans.layers import Layers
from airshed.sources import landing
from airshed.sources.landing import snapshot_file_inventory, snapshot_landing
from airshed.sources.raw import InvalidSnapshotError, raw_snapshot_load
from airshed.sources.scan import read_landed_text, snapshot_json_scan, with_lineage
from airshed.sources.tables import read_documents
from airshed.operators.transform import state_normalization

UTC = dt.timezone.utc


def doc(ts="01-03-2024 11:00:00", total="1", version="1.0", records=None):
    recs = records if records is not None else [{"last_update": ts, "station": "A"}]
    body = {"total": total, "version": version, "records": recs}
    return json.dumps({k: v for k, v in body.items() if v is not None}, indent=2)


# Made-up fetches: valid, cut off, empty, no records, bad time, no total, no version,
# a bare-number total, and a copy of the first body under another fetch time.
BODIES = [
    (1, doc()),
    (2, doc()[:30]),
    (3, ""),
    (4, doc(records=[])),
    (5, doc(ts="31-02-2024 11:00:00")),
    (6, doc(total=None)),
    (7, doc(version=None)),
    (8, doc(total=None).replace('"version"', '"total": 1, "version"')),
    (9, doc()),
    (10, "[1, 2]"),
]


@pytest.fixture()
def snaps(spark):
    rows = [(rid, dt.datetime(2024, 3, 1, 5, rid, 7, tzinfo=UTC),
             dt.datetime(2024, 3, 1, 6, rid, 0, 123456, tzinfo=UTC), body) for rid, body in BODIES]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["run_id", "fetched_at", "uploaded_at", "body"]))


def test_landing_is_idempotent_and_lossless(spark, snaps, scratch_dir):
    root = f"{scratch_dir}/landing"
    snapshot_landing(spark, snaps, root)
    first = {r.path: r for r in snapshot_file_inventory(spark, root).collect()}
    snapshot_landing(spark, snaps, root)
    again = {r.path: r for r in snapshot_file_inventory(spark, root).collect()}
    assert set(first) == set(again) and len(first) == len(BODIES)
    assert all(first[p].length == again[p].length for p in first)
    for path in first:
        with open(f"{root}/{path}", "rb") as fh:
            assert gzip.decompress(fh.read()).decode("utf-8") in {b for _, b in BODIES}
    hidden = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".tmp")]
    assert hidden == []
    # Modification times carry the upload time (to the file system's millisecond).
    stamps = {r.modification_time.replace(microsecond=r.modification_time.microsecond // 1000 * 1000)
              for r in first.values()}
    assert dt.datetime(2024, 3, 1, 6, 1, 0, 123000) in stamps


def test_tasks_hold_few_large_documents(spark, scratch_dir, monkeypatch):
    # Made-up documents of a megabyte each, all in one partition.
    large = doc()[:-1] + ', "note": "' + "x" * 1_000_000 + '"}'
    rows = [(i, dt.datetime(2024, 3, 1, 5, i, 7, tzinfo=UTC), dt.datetime(2024, 3, 1, 6, i, tzinfo=UTC)) for i in range(40)]
    snaps = (spark.createDataFrame(rows, "run_id long, fetched_at timestamp, uploaded_at timestamp").coalesce(1)
             .withColumn("body", F.lit(large)))
    writer = landing._write_documents

    def counted(root):
        write = writer(root)

        def run(batches):
            for batch in batches:
                os.makedirs(f"{scratch_dir}/held", exist_ok=True)
                name = os.path.basename(str(batch["file_name"][0]))
                open(f"{scratch_dir}/held/{name}-{len(batch)}", "w").close()
                yield from write(iter([batch]))

        return run

    monkeypatch.setattr(landing, "_write_documents", counted)
    before = dict(spark.conf.getAll)
    layers = Layers(scratch_dir)
    land_and_load(spark, layers, snaps)
    assert dict(spark.conf.getAll).items() >= before.items()
    held = [int(name.rsplit("-", 1)[1]) for name in os.listdir(f"{scratch_dir}/held")]
    assert sum(held) == 40 and max(held) < 16
    files = [os.path.join(d, f) for d, _, fs in os.walk(layers.raw) for f in fs if f.endswith(".parquet")]
    groups = [m.row_group(i).num_rows for f in files for m in [pq.ParquetFile(f).metadata] for i in range(m.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= 16


def test_delivered_documents_are_read_by_few_tasks(spark, scratch_dir):
    # Made-up documents, delivered in files of one row group each.
    made = spark.range(320).select("id", F.concat(F.lit("made up "), "id").alias("body"))
    made.repartition(16).write.parquet(f"{scratch_dir}/texts.parquet")
    copy = read_documents(spark, scratch_dir, "texts")
    groups = [[m.row_group(i).num_rows for i in range(m.num_row_groups)] for m in (pq.read_metadata(f[7:]) for f in copy.inputFiles())]
    assert len(groups) <= max(1, spark.sparkContext.defaultParallelism // 4)
    assert max(map(max, groups)) <= 16
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, made.collect()))


def test_scan_parses_whole_documents(spark, snaps, scratch_dir):
    root = f"{scratch_dir}/landing"
    snapshot_landing(spark, snaps, root)
    rows = {r.file_name: r for r in snapshot_json_scan(spark, root).collect()}
    assert len(rows) == len(BODIES)
    nulls = sum(r.json_data is None for r in rows.values())
    assert nulls == 2  # the cut-off and the empty body
    digests = [r.file_md5 for r in rows.values()]
    assert len(digests) - len(set(digests)) == 1  # fetches 1 and 9 share a body
    assert len({r.copy_ts for r in rows.values()}) == 1
    assert {r.file_load_ts.microsecond for r in rows.values()} == {123456}


def test_abort_writes_nothing_and_quarantine_loads_the_rest(spark, snaps, scratch_dir):
    layers = Layers(scratch_dir)
    snapshot_landing(spark, snaps, layers.landing)
    scanned = with_lineage(read_landed_text(spark, layers.landing), None)
    with pytest.raises(InvalidSnapshotError):
        raw_snapshot_load(spark, scanned, layers.raw, "abort")
    assert not os.path.exists(layers.raw)
    land_and_load(spark, layers, snaps)
    reasons = {r.run_id: r.reason for r in spark.read.parquet(layers.quarantine).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "no_records", 5: "bad_time",
                       6: "no_total", 7: "no_version", 10: "not_json"}
    raw = spark.read.parquet(layers.raw)
    assert raw.count() == 3
    assert raw.select("id").distinct().count() == 3
    # A replay adds nothing to either table but still names the dates it touches.
    assert land_and_load(spark, layers, snaps) == [dt.date(2024, 3, 1)]
    assert spark.read.parquet(layers.raw).count() == 3
    assert spark.read.parquet(layers.quarantine).count() == 7


def test_state_normalization_is_idempotent(spark):
    df = spark.createDataFrame([("Tamil_Nadu",), ("A_B_C",), (None,), (" Delhi",)], "state string")
    once = state_normalization(df)
    twice = state_normalization(once)
    assert [r.state for r in once.collect()] == ["Tamil Nadu", "A B C", None, " Delhi"]
    assert once.collect() == twice.collect()
    assert once.where(F.col("state").contains("_")).count() == 0


SMALL_HEAP_COPY = """
import sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from airshed.sources.tables import read_documents
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", f"{sys.argv[1]}/checkpoints").getOrCreate())
copy = read_documents(spark, sys.argv[1], "texts")
print("copied", *copy.agg(F.count("*"), F.countDistinct("id"), F.sum(F.length("body"))).first())
"""
