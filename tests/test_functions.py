"""Scalar rules: parsing, rounding, scoring, colours, keys and their SQL forms."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airshed.functions import (
    aqi_color, aqi_score, date_key, location_key, parse_snapshot_time, prominent_pollutant,
    reading_value, register_functions, row_key, row_maximum, sub_index_criteria,
)
from airshed.functions.calendar import landing_names

M = ["pm25", "pm10", "so2", "no2", "nh3", "co", "o3"]

# (pm25, pm10, so2, no2, nh3, co, o3) -> prominent pollutant, criteria, AQI
SCORING_CASES = [
    ((56, 70, 12, 4, 17, 47, 3), "PM10", 3, 70),
    ((None,) * 7, "PM25", 0, 0),
    ((0,) * 7, "PM25", 0, 0),
    ((50, 50, 1, 0, 0, 0, 0), "PM25", 2, 0),
    ((0, 0, 9, 9, 9, 9, 9), "SO2", 2, 0),
    ((10, 0, -1, 2, 0, 0, 0), "PM25", 3, 10),
    ((-5, 0, 3, 3, 0, 0, 0), "SO2", 2, 0),
    ((1, 2, 3, 4, 5, 6, 6), "CO", 3, 6),
]


def _plain_prominent(values):
    vals = [0 if v is None else v for v in values]
    names = ["PM25", "PM10", "SO2", "NO2", "NH3", "CO", "O3"]
    return names[vals.index(max(vals))]


def _plain_criteria(values):
    vals = [0 if v is None else v for v in values]
    return (1 if vals[0] > 0 or vals[1] > 0 else 0) + min(2, sum(v != 0 for v in vals[2:]))


def test_scoring_cases(spark):
    df = spark.createDataFrame([c[0] for c in SCORING_CASES], ", ".join(f"{m} long" for m in M))
    rows = df.select(prominent_pollutant(*M).alias("p"), sub_index_criteria(*M).alias("c"),
                     aqi_score(*M).alias("a")).collect()
    for (values, p, c, a), row in zip(SCORING_CASES, rows):
        assert (row.p, row.c, row.a) == (p, c, a), values
        assert row.p == _plain_prominent(values)
        assert row.c == _plain_criteria(values)


def test_scoring_matches_plain_model_on_random_rows(spark):
    import random
    rng = random.Random(7)
    data = [tuple(rng.choice([None, 0, -1, 1, 2, 5, 50, 51, 400]) for _ in M) for _ in range(300)]
    df = spark.createDataFrame(data, ", ".join(f"{m} long" for m in M))
    got = df.select(prominent_pollutant(*M), sub_index_criteria(*M), aqi_score(*M),
                    row_maximum(*M)).collect()
    for values, row in zip(data, got):
        crit = _plain_criteria(values)
        present = [v for v in values if v is not None]
        top = max(present) if present else None
        assert row[0] == _plain_prominent(values)
        assert row[1] == crit
        assert row[2] == (top if crit > 2 else 0)
        assert row[3] == top


def test_sql_registered_functions_match_expressions(spark):
    register_functions(spark)
    rows = spark.sql(
        "SELECT prominent_pollutant(56,70,12,4,17,47,3) p, three_sub_index_criteria(10,0,-1,2,0,0,0) c,"
        " get_value('40.5') a, get_value('NA') b, get_value(NULL) n, get_value('-2.5') d,"
        " prominent_pollutant(10.2, 10.4, 1, 1, 0, 0, 0) q").first()
    assert (rows.p, rows.c, rows.a, rows.b, rows.n, rows.d, rows.q) == ("PM10", 3, 41, 0, 0, -3, "PM25")
    with pytest.raises(Exception):
        spark.sql("SELECT get_value('N/A')").collect()


@pytest.mark.parametrize("text,expected", [
    ("01-03-2024 11:00:00", dt.datetime(2024, 3, 1, 11)),
    ("31-12-2017 23:59:59", dt.datetime(2017, 12, 31, 23, 59, 59)),
    ("31-02-2024 11:00:00", None),
    ("01-03-2024 24:00:00", None),
    ("01-03-2024 11:60:00", None),
    ("01-03-2024 11:00:60", None),
    ("1-03-2024 11:00:00", None),
    ("01-03-2024  11:00:00", None),
    ("01-03-2024 11:00:00 ", None),
    ("01-03-2024 11:00:00\n", None),
    ("2024-03-01 11:00:00", None),
    ("NA", None),
    ("", None),
    (None, None),
])
def test_parse_snapshot_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_snapshot_time("t")).first()[0]
    assert got == expected


def test_parse_snapshot_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on this day does not exist in New York (daylight-saving gap).
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.createDataFrame([("10-03-2024 02:30:00",)], "t string") \
            .select(parse_snapshot_time("t")).first()[0]
        assert got == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text,expected", [
    ("40.5", 41), ("-2.5", -3), ("2.4999", 2), ("0.5", 1), ("-0.4", 0), ("7", 7), ("+3.5", 4),
    ("NA", 0), (None, 0), ("12.0", 12), ("0.49999999999999999999", 0), ("999.5", 1000),
])
def test_reading_value(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(reading_value("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize("junk", ["-", "N/A", "na", "***", "..", "1e3", " 5", "5 ", "null", "5."])
def test_reading_value_rejects_junk(spark, junk):
    df = spark.createDataFrame([(junk,)], "t string").select(reading_value("t"))
    with pytest.raises(Exception):
        df.collect()


def test_color_bands_at_bounds(spark):
    cases = {0: "#00B150", 50: "#00B150", 51: "#96CD5D", 100: "#96CD5D", 101: "#FFFF00",
             150: "#FFFF00", 151: "#FFBF00", 200: "#FFBF00", 201: "#FF0000", 250: "#FF0000",
             251: "#771A83", 400: "#771A83", 401: "#96CD5D", 1000: "#96CD5D"}
    df = spark.createDataFrame([(k,) for k in cases], "aqi long")
    got = {r.aqi: r.c for r in df.select("aqi", aqi_color("aqi").alias("c")).collect()}
    assert got == cases
    custom = df.select("aqi", aqi_color("aqi", [(100, "low")], "high").alias("c")).collect()
    assert {r.aqi: r.c for r in custom}[101] == "high"


def test_keys_laws(spark):
    rows = [
        (dt.datetime(2024, 3, 1, 11), Decimal("13.0000001"), Decimal("80.1")),
        (dt.datetime(2024, 3, 1, 11), None, Decimal("80.1")),
        (dt.datetime(2024, 3, 1, 11), Decimal("80.1"), None),
        (None, None, None),
        (dt.datetime(2024, 3, 1, 12), Decimal("13.0000001"), Decimal("80.1")),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, lat decimal(12,7), lon decimal(12,7)")
    got = df.select(date_key("ts").alias("d"), location_key("lat", "lon").alias("l"),
                    row_key("ts", "lat", "lon").alias("r")).collect()
    assert len({r.l for r in got[:3]}) == 3  # (null, x) differs from (x, null)
    assert got[0].l == got[4].l and got[0].d != got[4].d
    assert len({r.r for r in got}) == 5
    assert all(r.d is not None and r.l is not None and r.r is not None for r in got)
    # The key depends on the value, not the decimal scale.
    other = spark.createDataFrame([(Decimal("13.00000010"), Decimal("80.100"))],
                                  "lat decimal(20,8), lon decimal(10,3)")
    assert other.select(location_key("lat", "lon")).first()[0] == got[0].l


def test_landing_names_use_indian_wall_clock(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 18, 37, 34, 900000,
                                                 tzinfo=dt.timezone.utc),)], "t timestamp")
        names = landing_names("t")
        got = df.select(*[c.alias(k) for k, c in names.items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got.local_time == dt.datetime(2019, 1, 2, 0, 7, 34, 900000)
    assert got.folder == "india/2019_01_02/"
    assert got.file_name == "air_quality_data_2019_01_02_00_07_34.json"
    assert got.landed_name == "india/2019_01_02/air_quality_data_2019_01_02_00_07_34.json.gz"


def test_no_python_workers_in_scoring_plans(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7)], ", ".join(f"{m} long" for m in M))
    plan = df.select(prominent_pollutant(*M), aqi_score(*M), aqi_color(F.lit(3)))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ntz_literal_ignores_zones(spark):
    from airshed.functions.calendar import ntz_literal
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.range(1).select(ntz_literal(dt.datetime(2024, 3, 10, 2, 30))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2024, 3, 10, 2, 30)
