"""Star-schema keys and the flat cleaning rules, checked against pandas on the given tables."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airshed.jobs import flat


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _exports(data_dir):
    feed = pd.read_parquet(f"{data_dir}/feed_records.parquet")
    first = feed[feed.row_no == 0].drop_duplicates("source_file").copy()
    ok = first.last_update.fillna("").map(lambda t: bool(re.fullmatch(
        r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9]", t)))
    first = first[ok].copy()
    first["ts"] = pd.to_datetime(first.last_update, format="%d-%m-%Y %H:%M:%S", errors="coerce")
    first = first[first.ts.notna()]
    winners = (first.sort_values(["ts", "modified_at", "source_file"])
               .groupby("ts").tail(1).set_index("source_file").ts)
    return feed, winners


def test_flat_cleaning_keeps_whole_winning_files(spark, data_dir):
    feed, winners = _exports(data_dir)
    want = feed[feed.source_file.isin(winners.index)]
    got = flat.flat_cleaned_readings(spark, data_dir)
    assert got.count() == len(want)
    per_file = {r._stg_file_name: r.n for r in got.groupBy("_stg_file_name")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_file == want.groupby("source_file").size().to_dict()
    ids = got.groupBy("_stg_file_name").agg(F.count_distinct("id").alias("k"), F.first("id").alias("id"))
    rows = ids.collect()
    assert all(r.k == 1 for r in rows) and len({r.id for r in rows}) == len(rows)
    times = {r._stg_file_name: r.idx_record_ts for r in got.select("_stg_file_name", "idx_record_ts")
             .distinct().collect()}
    assert times == {k: v.to_pydatetime() for k, v in winners.items()}


def test_keys_link_fact_to_dimensions(spark, data_dir):
    dates = flat.date_dimension(spark, data_dir)
    locs = flat.location_dimension(spark, data_dir)
    fact = flat.aqi_fact_table(spark, data_dir)
    assert dates.select("date_pk").distinct().count() == dates.count()
    assert fact.join(dates, fact.date_fk == dates.date_pk, "left_anti").count() == 0
    assert fact.join(locs, fact.location_fk == locs.location_pk, "left_anti").count() == 0
    keys = flat.surrogate_keys(spark, data_dir)
    pairs = keys.select("latitude", "longitude", "location_key").distinct()
    assert pairs.count() == pairs.select("latitude", "longitude").distinct().count() \
        == pairs.select("location_key").distinct().count()


def test_location_key_collisions(spark, data_dir):
    locs = flat.location_dimension(spark, data_dir).toPandas()
    sizes = locs.groupby("location_pk").size()
    want = locs[locs.location_pk.map(sizes) > 1]
    got = flat.location_key_collisions(spark, data_dir).toPandas()
    assert len(got) == len(want)
    assert (got.n_rows == got.location_pk.map(sizes)).all()
    some = int(locs.location_pk.iloc[0])
    one = flat.location_key_collisions(spark, data_dir, key=some).collect()
    assert len(one) == sizes[some] and all(r.n_rows == sizes[some] for r in one)
