"""A plain-Python model of the snapshot path, used as the brute-force expectation.

It parses each document with ``json.loads`` and applies the loading and
deduplication rules row by row, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pandas as pd

IST = dt.timedelta(hours=5, minutes=30)
TIME_RE = re.compile(r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9]")
INT_RE = re.compile(r"[+-]?[0-9]+")


def parse_time(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S")
    except ValueError:
        return None


def landed_name(fetched_at) -> str:
    local = pd.Timestamp(fetched_at).tz_convert("UTC").tz_localize(None) + IST
    return f"india/{local:%Y_%m_%d}/air_quality_data_{local:%Y_%m_%d_%H_%M_%S}.json.gz"


def field_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def header(body: str) -> dict:
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    out = {"is_object": isinstance(doc, dict), "idx_record_ts": None, "record_count": None,
           "json_version": None, "n_records": None, "records": []}
    if not isinstance(doc, dict):
        return out
    recs = doc.get("records")
    if isinstance(recs, list):
        out["n_records"] = len(recs)
        out["records"] = recs
        if recs and isinstance(recs[0], dict):
            out["idx_record_ts"] = parse_time(recs[0].get("last_update"))
    total = doc.get("total")
    total_text = field_text(total)
    if total_text is not None and INT_RE.fullmatch(total_text):
        out["record_count"] = int(total_text)
    out["json_version"] = field_text(doc.get("version"))
    return out


def reason(h: dict):
    if not h["is_object"]:
        return "not_json"
    if not h["n_records"]:
        return "no_records"
    if h["idx_record_ts"] is None:
        return "bad_time"
    if h["record_count"] is None:
        return "no_total"
    if h["json_version"] is None:
        return "no_version"
    return None


class SnapshotModel:
    def __init__(self, snapshots: pd.DataFrame):
        files = []
        for row in snapshots.itertuples(index=False):
            h = header(row.body)
            files.append({
                "run_id": row.run_id, "file_name": landed_name(row.fetched_at),
                "uploaded_at": pd.Timestamp(row.uploaded_at).tz_convert("UTC").tz_localize(None),
                "md5": hashlib.md5(row.body.encode("utf-8")).hexdigest(),
                "reason": reason(h), **h})
        self.files = files
        self.valid = [f for f in files if f["reason"] is None]
        by_time = {}
        for f in self.valid:
            by_time.setdefault(f["idx_record_ts"], []).append(f)
        self.ranked = {}
        for ts, group in by_time.items():
            group.sort(key=lambda f: (f["uploaded_at"], f["file_name"], f["md5"]), reverse=True)
            self.ranked[ts] = group
        self.winners = {ts: g[0] for ts, g in self.ranked.items()}

    def cleaned(self) -> list[tuple]:
        out = []
        for ts, f in self.winners.items():
            for rec in f["records"]:
                rec = rec if isinstance(rec, dict) else {}
                out.append((ts, *[field_text(rec.get(k)) for k in (
                    "country", "state", "city", "station", "latitude", "longitude",
                    "pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg")],
                    f["file_name"], f["uploaded_at"], f["md5"]))
        return out

    def as_export_rows(self) -> pd.DataFrame:
        """Winning records in the shape of flat export rows, for the SQL model."""
        rows = []
        for ts, f in self.winners.items():
            for pos, rec in enumerate(f["records"]):
                rec = rec if isinstance(rec, dict) else {}
                rows.append({
                    "source_file": f["file_name"], "modified_at": f["uploaded_at"], "row_no": pos,
                    "country": field_text(rec.get("country")), "state": field_text(rec.get("state")),
                    "city": field_text(rec.get("city")), "station": field_text(rec.get("station")),
                    "last_update": ts.strftime("%d-%m-%Y %H:%M:%S") if pos == 0 else None,
                    "latitude": field_text(rec.get("latitude")),
                    "longitude": field_text(rec.get("longitude")),
                    "pollutant_id": field_text(rec.get("pollutant_id")),
                    "pollutant_min": field_text(rec.get("pollutant_min")),
                    "pollutant_max": field_text(rec.get("pollutant_max")),
                    "pollutant_avg": field_text(rec.get("pollutant_avg")),
                })
        return pd.DataFrame(rows)

    def dropped_stations(self) -> dict:
        out = {}
        for ts, group in self.ranked.items():
            def stations(f):
                return {tuple(field_text(r.get(k)) if isinstance(r, dict) else None
                              for k in ("country", "state", "city", "station")) for r in f["records"]}
            won = stations(group[0])
            for loser in group[1:]:
                for s in stations(loser) - won:
                    out[(ts, *s)] = out.get((ts, *s), 0) + 1
        return out
