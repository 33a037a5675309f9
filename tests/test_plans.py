"""Physical plans: native expressions only, broadcast dimensions, pruned scans, unshuffled bodies."""

import re

import pytest
from pyspark.sql import functions as F

from airshed.jobs import flat
from airshed.operators.dedup import winning_documents
from airshed.operators.flatten import cleaned_readings
from airshed.plans.build import refresh_layers
from airshed.plans.incremental import land_and_load
from airshed.plans.layers import Layers
from airshed.sources.raw import raw_table
from tests.helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    flat.city_daily_aqi, flat.star_joined_readings, flat.dashboard_request_trends,
    flat.latest_station_map, flat.scored_readings, flat.sql_function_registration,
    flat.reading_quarantine, flat.top_polluted_cities_daily,
])
def test_flat_jobs_run_native(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.01"))
    for node in PYTHON_NODES:
        assert node not in plan


def test_star_join_broadcasts_dimensions(spark, data_root):
    plan = plan_text(flat.star_joined_readings(spark, f"{data_root}/sf0.01"))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_export_scan_prunes_columns_and_pushes_first_row_filter(spark, data_root):
    plan = plan_text(flat.flat_cleaned_readings(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(row_no,0)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("pollutant_min" not in s or "pollutant_max" in s for s in schemas)


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    layers = Layers(str(tmp_path_factory.mktemp("plans")))
    land_and_load(spark, layers, spark.read.parquet(f"{data_root}/sf0.001/snapshot_files.parquet"))
    refresh_layers(spark, layers)
    return layers


def test_documents_are_never_shuffled(spark, stored):
    raw = raw_table(spark, stored.raw, with_body=True)
    plan = plan_text(cleaned_readings(winning_documents(raw)))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert exchanges, plan
    assert all("body" not in cols for cols in exchanges)
    assert "BroadcastHashJoin LeftSemi" in plan


def test_broadcast_if_small_respects_both_bounds(spark):
    from airshed.operators.joins import broadcast_if_small
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, s string")
    small = broadcast_if_small(df)
    assert "broadcast" in plan_text(spark.range(10).join(small, F.col("id") == F.col("k"))).lower()
    by_rows = broadcast_if_small(df, max_rows=10)
    by_bytes = broadcast_if_small(df, max_bytes=1000)
    assert by_rows is df and by_bytes is df
