"""Forecasts, alerts, accuracy and neighbours, over rows made up for these tests and the given tables."""

import collections
import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airshed.jobs import stored
from airshed.operators import nearby
from airshed.schema import LABEL_TO_MEASURE
from tests.helpers import norm
from tests.snapshot_model import SnapshotModel, field_text, parse_time

DAY = dt.datetime(2024, 5, 1)
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def city_hours(spark, rows):
    return spark.createDataFrame([("I", None, city, DAY + dt.timedelta(hours=h), float(aqi), name) for city, h, aqi, name in rows],
                                 "country string, state string, city string, measurement_time timestamp_ntz, aqi double, "
                                 "prominent_pollutant string").withColumn("aqi", F.col("aqi").cast("decimal(16,6)"))


def test_forecasts_beat_repeating_the_last_hour(spark, data_root):
    rows = stored.city_aqi_forecast(spark, f"{data_root}/sf0.01").toPandas()
    now = rows[rows.lead == 1].assign(forecast_for=lambda d: d.issued_at)[["country", "state", "city", "issued_at"]]
    assert len(rows) == 6 * len(now)
    came = rows.dropna(subset=["actual"]).astype({"actual": float})
    known = came[["country", "state", "city", "forecast_for", "actual"]].drop_duplicates().rename(
        columns={"forecast_for": "issued_at", "actual": "last"})
    both = came.merge(known, on=["country", "state", "city", "issued_at"])
    assert len(both) > 1000
    assert (both.forecast - both.actual).abs().mean() <= 0.9 * (both["last"] - both.actual).abs().mean()


def names_of(rec):
    texts = [field_text(rec.get(k)) for k in ("country", "state", "city", "station")]
    texts[1] = texts[1] and texts[1].replace("_", " ")
    return tuple(t and t.strip(" ") for t in texts)


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accuracy_equals_a_plain_check_of_each_record(spark, data_root, scale):
    model = SnapshotModel(pd.read_parquet(f"{data_root}/{scale}/snapshot_files.parquet"))
    want = collections.defaultdict(lambda: [0] * 8)
    for ts, file in model.winners.items():
        records = [r if isinstance(r, dict) else {} for r in file["records"]]
        copies = collections.Counter((names_of(r), field_text(r.get("pollutant_id"))) for r in records)
        for r in records:
            low, mean, high = (number(field_text(r.get(f"pollutant_{k}"))) for k in ("min", "avg", "max"))
            present = [v for v in (low, mean, high) if v is not None]
            label = field_text(r.get("pollutant_id"))
            broken = [mean is None, present != sorted(present), label not in LABEL_TO_MEASURE,
                      None in (number(field_text(r.get("latitude"))), number(field_text(r.get("longitude")))),
                      parse_time(r.get("last_update")) != ts, copies[names_of(r), label] > 1]
            counts = want[(ts.date(), *names_of(r))]
            for i, n in enumerate([1, *broken, not any(broken)]):
                counts[i] += n
    got = {tuple(r)[:5]: tuple(r)[5:] for r in stored.reading_accuracy(spark, f"{data_root}/{scale}").collect()}
    assert got == {k: (*v, v[7] / v[0]) for k, v in want.items()}


def km(a, b):
    (p, q), (r, s) = ([math.radians(float(c)) for c in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_estimates_equal_those_over_all_pairs(spark):
    places = [(10, 179.9), (10, -179.9), (10.2, 179.95), (10.2, 179.95), (89.9, 0), (89.9, 180), (None, 5), (-10, 20), (10.0001, 179.9)]
    rows = [(DAY + dt.timedelta(hours=h), "I", "A_B" if i % 2 else "A B", "C", f"s{i % 8} ", *place, str(10 * i + h) if i != 2 else "NA")
            for h in (0, 1) for i, place in enumerate(places)]
    pivoted = spark.createDataFrame(
        [(*r[:5], *(None if c is None else float(c) for c in r[5:7]), r[7]) for r in rows],
        "idx_record_ts timestamp_ntz, country string, state string, city string, station string, latitude double, longitude double, "
        "pm25_avg string")
    for m in set(LABEL_TO_MEASURE.values()) - {"pm25_avg"}:
        pivoted = pivoted.withColumn(m, F.lit(None).cast("string"))
    found = nearby.nearby_station_estimates(pivoted).collect()
    assert len(found) == 7 * len(rows)
    assert all(r.neighbours == 0 and r.estimate is None for r in found if r.pollutant != "PM2.5")
    got = {(r.idx_record_ts, r.station, r.latitude, r.longitude): r for r in found if r.pollutant == "PM2.5"}
    for a in rows:
        near = [(max(km(a[5:7], b[5:7]), 0.1), float(b[7])) for b in rows
                if a[0] == b[0] and a[4] != b[4] and b[7] != "NA" and None not in (a[5], b[5]) and km(a[5:7], b[5:7]) <= 50]
        r = got[a[0], a[4], a[5], a[6]]
        assert r.neighbours == len(near) and r.value == (None if a[7] == "NA" else float(a[7]))
        if near:
            weights = [1 / d ** 2 for d, _ in near]
            mean = sum(w * v for w, (_, v) in zip(weights, near, strict=True)) / sum(weights)
            assert math.isclose(r.estimate, mean, rel_tol=1e-6) and math.isclose(r.nearest_km, min(near)[0], rel_tol=1e-6)
        else:
            assert norm(r.estimate) is None and r.nearest_km is None
