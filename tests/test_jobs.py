"""Single-selection jobs pick the busiest servable request; lists and orders hold."""

from pyspark.sql import functions as F

from airshed.jobs import flat
from airshed.jobs.common import FlatModel, busiest_selection
from airshed.operators import serving
from airshed.sources.tables import temp_table
from tests.helpers import plan_text, rows_of


def test_default_trend_is_the_busiest_served_request(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    m = FlatModel(spark, data_dir)
    served = m.star.select("state", "city", "station", F.to_date("measurement_time").alias("selected_date"))
    pick = busiest_selection(m.requests, "station_day", ("state", "city", "station", "selected_date"), served)
    trend = flat.station_day_trend(spark, data_dir).collect()
    assert trend and all((r.state, r.city, r.station) == (pick["state"], pick["city"], pick["station"])
                         for r in trend)
    assert [r.hour for r in trend] == sorted(r.hour for r in trend)
    head = flat.station_headline(spark, data_dir).collect()
    assert len(head) == 1 and head[0].hour == max(r.hour for r in trend)
    assert head[0].aqi == max(r.aqi for r in trend if r.hour == head[0].hour)
    recent = [r.hour for r in flat.station_recent_first(spark, data_dir).collect()]
    assert recent == sorted(recent, reverse=True)


def test_chosen_rows_equal_those_of_the_whole_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    m = FlatModel(spark, data_dir)
    # A place whose coordinates several stations share: its trend holds all their rows.
    shared = flat.location_key_collisions(spark, data_dir).where("station IS NOT NULL").orderBy("station").first()
    at = m.star.where((F.col("station") == shared.station) & (F.col("city") == shared.city)).orderBy("measurement_time").first()
    ts, day = at.measurement_time, at.measurement_time.date()
    names = (at.state, at.city, at.station)
    assert rows_of(flat.station_day_trend(spark, data_dir, *names, day)) == rows_of(
        serving.station_day_trend(m.fact, *m.dimensions, *names, day))
    assert rows_of(flat.city_hour_lookup(spark, data_dir, at.city, ts)) == rows_of(
        serving.city_hour_lookup(m.hourly, at.city, ts))
    assert rows_of(flat.station_hour_lookup(spark, data_dir, "India", *names, ts)) == rows_of(
        serving.station_hour_lookup(m.scored, "India", *names, ts))
    assert rows_of(flat.station_history(spark, data_dir, "India", at.state, at.station)) == rows_of(
        serving.station_history(m.wide, "India", at.state, at.station))
    assert rows_of(flat.latest_station_map(spark, data_dir)) == rows_of(serving.latest_station_map(m.fact, *m.dimensions))


def test_chosen_station_reaches_the_scan(spark, data_root):
    plan = plan_text(flat.station_history(spark, f"{data_root}/sf0.01", "India", "Delhi", "some station"))
    assert "EqualTo(station,some station)" in plan


def test_busiest_selection_counts_each_request_once(spark):
    rows = [(1, "station_day", "S", "A"), (1, "station_day", "S", "A"), (1, "station_day", "S", "A"),
            (2, "station_day", "S", "B"), (3, "station_day", "S", "B"), (4, "city_hour", "S", "A")]
    reqs = spark.createDataFrame(rows, "request_id long, kind string, state string, city string")
    assert busiest_selection(reqs, "station_day", ("state", "city")) == {"state": "S", "city": "B"}
    served = spark.createDataFrame([("S", "A")], "state string, city string")
    assert busiest_selection(reqs, "station_day", ("state", "city"), served) == {"state": "S", "city": "A"}
    assert busiest_selection(reqs, "station_hour", ("state",)) is None


def test_lists_are_ordered(spark, data_root):
    data_dir = f"{data_root}/odd"
    states = [r.state for r in flat.list_states(spark, data_dir).collect()]
    named = [s for s in states if s is not None]
    assert named == sorted(named) and (None not in states or states[-1] is None)
    cities = [r.city for r in flat.list_cities(spark, data_dir).collect()]
    assert cities, "the busiest requested state has cities"
    named = [c for c in cities if c is not None]
    assert named == sorted(named, reverse=True) and (None not in cities or cities[0] is None)
    dates = [r.measurement_date for r in flat.list_dates(spark, data_dir).collect()]
    assert dates == sorted(dates, reverse=True)
    assert flat.list_cities(spark, data_dir, state="no such state").count() == 0


def test_temp_table_serves_sql(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    temp_table(df, "airshed_numbers")
    assert spark.sql("SELECT sum(x) FROM airshed_numbers").first()[0] == 3
