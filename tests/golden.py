"""A tiny hand-worked feed: three snapshot files for one day, all values made up.

f1 and f2 are fetches of the 11:00 snapshot; f2 was modified later and wins,
so f1's reading disappears. f3 is the 23:00 snapshot. Station B repeats SO2
(text maximum '9' beats '100') and has NA and null readings.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

UTC = dt.timezone.utc
DAY = dt.date(2024, 3, 1)

STATIONS = {
    "A": ("Tamil_Nadu", "Alpha", "13.0000001", "80.1"),
    "B": ("Tamil_Nadu", "Alpha", "13.1", "80.2"),
    "C": ("Delhi", "Beta", "28.6", "77.2"),
}


def record(station, label, avg, last_update):
    state, city, lat, lon = STATIONS[station]
    return {"country": "India", "state": state, "city": city, "station": station,
            "last_update": last_update, "latitude": lat, "longitude": lon,
            "pollutant_id": label, "pollutant_min": "1", "pollutant_max": "999",
            "pollutant_avg": avg}


def document(readings, last_update, total=None):
    recs = [record(s, label, avg, last_update) for s, label, avg in readings]
    return json.dumps({"status": "ok", "version": "1.0", "total": str(total or len(recs)),
                       "records": recs}, indent=4)


F1 = [("A", "PM2.5", "999")]
F2 = [("A", "PM2.5", "56"), ("A", "PM10", "70"), ("A", "SO2", "12"), ("A", "NO2", "4"),
      ("A", "NH3", "17"), ("A", "CO", "47"), ("A", "OZONE", "3"),
      ("B", "PM2.5", "NA"), ("B", "PM10", "40.5"), ("B", "SO2", "9"), ("B", "SO2", "100"),
      ("B", "NO2", None),
      ("C", "PM2.5", "420"), ("C", "PM10", "420"), ("C", "CO", "30"), ("C", "OZONE", "8")]
F3 = [("A", "PM2.5", "101"), ("A", "PM10", "90"), ("A", "NO2", "21"), ("A", "CO", "10"),
      ("C", "SO2", "5"), ("C", "NO2", "6"), ("C", "CO", "7")]


def at(hour, minute, second=0):
    return dt.datetime(2024, 3, 1, hour, minute, second, tzinfo=UTC)


def snapshot_rows() -> pd.DataFrame:
    """``snapshot_files`` rows: run_id, fetched_at, uploaded_at, body."""
    rows = [
        (1, at(5, 34), at(11, 5), document(F1, "01-03-2024 11:00:00")),
        (2, at(6, 4), at(11, 35), document(F2, "01-03-2024 11:00:00")),
        (3, at(17, 34), at(23, 5), document(F3, "01-03-2024 23:00:00")),
    ]
    return pd.DataFrame(rows, columns=["run_id", "fetched_at", "uploaded_at", "body"])


# Expected rows: measures in the order pm25, pm10, so2, no2, nh3, co, o3.
FACT = {
    ("A", 11): ((56, 70, 12, 4, 17, 47, 3), "PM10", 70),
    ("B", 11): ((0, 41, 9, 0, 0, 0, 0), "PM10", 0),
    ("C", 11): ((420, 420, 0, 0, 0, 30, 8), "PM25", 420),
    ("A", 23): ((101, 90, 0, 21, 0, 10, 0), "PM25", 101),
    ("C", 23): ((0, 0, 5, 6, 0, 7, 0), "CO", 0),
}
HOUR = {
    ("Alpha", 11): (("28", "55.5", "10.5", "2", "8.5", "23.5", "1.5"), "PM10", "55.5"),
    ("Alpha", 23): (("101", "90", "0", "21", "0", "10", "0"), "PM25", "101"),
    ("Beta", 11): (("420", "420", "0", "0", "0", "30", "8"), "PM25", "420"),
    ("Beta", 23): (("0", "0", "5", "6", "0", "7", "0"), "CO", "0"),
}
DAY_ROWS = {
    "Alpha": ((65, 73, 5, 12, 4, 17, 1), "PM10", 73),
    "Beta": ((210, 210, 3, 3, 0, 19, 4), "PM25", 210),
}
