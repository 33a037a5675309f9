"""Snapshot-path jobs against the brute-force model, on the given tables."""

import collections

import pandas as pd
import pytest

from airshed.jobs import snapshots
from airshed.jobs.sql import oracle_sql
from tests.helpers import diff_message, duckdb_rows, norm, rows_of
from tests.snapshot_model import SnapshotModel

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    snaps = pd.read_parquet(f"{data_dir}/snapshot_files.parquet")
    return data_dir, SnapshotModel(snaps)


def counter(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def test_header(spark, case):
    data_dir, model = case
    got = rows_of(snapshots.snapshot_header(spark, data_dir))
    want = counter((f["run_id"], f["idx_record_ts"], f["record_count"], f["json_version"],
                    f["n_records"]) for f in model.files)
    assert got == want, diff_message(got, want)


def test_landing_names(spark, case):
    data_dir, model = case
    got = {r.run_id: r.landed_name for r in snapshots.landing_file_names(spark, data_dir).collect()}
    assert got == {f["run_id"]: f["file_name"] for f in model.files}


def test_quarantine_and_raw(spark, case):
    data_dir, model = case
    got = rows_of(snapshots.bad_snapshot_quarantine(spark, data_dir))
    want = counter((f["run_id"], f["file_name"], f["uploaded_at"], f["reason"])
                   for f in model.files if f["reason"])
    assert got == want, diff_message(got, want)
    raw = snapshots.raw_snapshot_load(spark, data_dir)
    got = rows_of(raw.select("idx_record_ts", "record_count", "json_version", "_stg_file_name",
                             "_stg_file_load_ts", "_stg_file_md5"))
    want = counter((f["idx_record_ts"], f["record_count"], f["json_version"], f["file_name"],
                    f["uploaded_at"], f["md5"]) for f in model.valid)
    assert got == want, diff_message(got, want)
    ids = raw.select("id").distinct().count()
    assert ids == len(model.valid)


def test_winners_superseded_and_ranks(spark, case):
    data_dir, model = case
    got = rows_of(snapshots.latest_snapshot_files(spark, data_dir).select(
        "idx_record_ts", "_stg_file_name"))
    want = counter((ts, f["file_name"]) for ts, f in model.winners.items())
    assert got == want, diff_message(got, want)
    got = rows_of(snapshots.superseded_file_report(spark, data_dir).select(
        "_stg_file_name", "idx_record_ts", "winner_file_name", "same_content", "rank"))
    want = counter((f["file_name"], ts, g[0]["file_name"], f["md5"] == g[0]["md5"], i + 1)
                   for ts, g in model.ranked.items() for i, f in enumerate(g) if i > 0)
    assert got == want, diff_message(got, want)
    audit = snapshots.file_rank_audit(spark, data_dir, n=None).collect()
    assert len(audit) == len(model.valid)
    top = snapshots.file_rank_audit(spark, data_dir).collect()
    latest = sorted(((ts, i + 1) for ts, g in model.ranked.items() for i in range(len(g))),
                    key=lambda x: (-x[0].timestamp(), x[1]))[:10]
    assert [(r.idx_record_ts, r.latest_file_rank) for r in top] == latest


def test_dropped_stations(spark, case):
    data_dir, model = case
    got = rows_of(snapshots.dropped_station_report(spark, data_dir))
    want = counter((*k, n) for k, n in model.dropped_stations().items())
    assert got == want, diff_message(got, want)


def test_typed_and_cleaned(spark, case):
    data_dir, model = case
    typed = snapshots.typed_readings(spark, data_dir)
    got = rows_of(typed.select("idx_record_ts", "country", "state", "city", "station",
                               "pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg",
                               "_stg_file_name", "_stg_file_load_ts", "_stg_file_md5"))
    want = counter((r[0], *r[1:5], *r[7:11], *r[11:14]) for r in model.cleaned())
    assert got == want, diff_message(got, want)
    cleaned = snapshots.cleaned_readings(spark, data_dir)
    assert cleaned.count() == len(model.cleaned())
    assert "position" not in cleaned.columns


def test_record_total_mismatch(spark, case):
    data_dir, model = case
    got = rows_of(snapshots.record_total_mismatch(spark, data_dir).select(
        "_stg_file_name", "record_count", "n_records", "difference"))
    want = counter((f["file_name"], f["record_count"], f["n_records"],
                    f["record_count"] - f["n_records"])
                   for f in model.valid if f["record_count"] != f["n_records"])
    assert got == want, diff_message(got, want)
