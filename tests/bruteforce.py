"""Plain-Python brute-force versions of the jobs, to check them on small data."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

FIELDS = ["EVENT_NO_TRIP", "EVENT_NO_STOP", "OPD_DATE", "VEHICLE_ID", "METERS", "ACT_TIME",
          "GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP"]
INTS = {"EVENT_NO_TRIP", "EVENT_NO_STOP", "VEHICLE_ID", "METERS", "ACT_TIME"}
DOUBLES = {"GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP"}
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def to_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == int(v) else None
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if not d.is_finite() or d != d.to_integral_value():
            return None
        i = int(d)
        return i if -2**63 <= i < 2**63 else None
    return None


def to_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if math.isnan(f) else f


def typed(obj: dict) -> dict:
    out = {}
    for k in FIELDS:
        v = obj.get(k)
        if k in INTS:
            out[k] = to_int(v)
        elif k in DOUBLES:
            out[k] = to_double(v)
        else:
            out[k] = v if isinstance(v, str) else None
    return out


def decode_object(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def file_objects(path: str, body: str):
    if not path.endswith(".json"):
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if isinstance(obj, dict):
        return [obj]
    if isinstance(obj, list):
        return [o for o in obj if isinstance(o, dict)]
    return None


def service_day(opd):
    try:
        day = int(opd[0:2])
        month = MONTHS.index(opd[2:5].upper()) + 1
        year = int(opd[5:9])
        return dt.date(year, month, day)
    except (ValueError, TypeError):
        return None


def reject_reason(r: dict, roster: set):
    if any(r[k] is None for k in FIELDS):
        return "check_required_fields"
    if r["VEHICLE_ID"] not in roster:
        return "check_vehicle_id"
    if r["METERS"] < 0:
        return "check_meters"
    if not -124 <= r["GPS_LONGITUDE"] <= -122:
        return "check_longitude"
    if not 45 <= r["GPS_LATITUDE"] <= 46:
        return "check_latitude"
    if r["GPS_HDOP"] > 20 and r["GPS_SATELLITES"] < 2:
        return "check_gps_quality"
    if r["EVENT_NO_TRIP"] == 0:
        return "check_trip_number"
    if r["EVENT_NO_STOP"] == 0:
        return "check_stop_number"
    pattern = r"^[0-9]{2}[a-zA-Z]{3}[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
    if not re.match(pattern, r["OPD_DATE"]) or service_day(r["OPD_DATE"]) is None:
        return "check_service_date"
    if not 0 <= r["ACT_TIME"] <= 172799:
        return "check_act_time"
    return None


def roster_ids(lines):
    ids = set()
    for line in lines:
        t = line.strip(" \t\r\n\x0b\x0c")
        if re.fullmatch(r"-?[0-9]+", t):
            ids.add(int(t))
    return ids


def records(files, messages):
    """Typed raw records of ``files`` [(path, body)] and ``messages`` [(id, payload)]."""
    out = []
    for path, body in files:
        for obj in file_objects(path, body) or []:
            out.append(typed(obj))
    seen = set()
    for mid, payload in messages:
        if mid in seen:
            continue
        seen.add(mid)
        obj = decode_object(payload)
        if obj is not None:
            out.append(typed(obj))
    return out


def breadcrumb_rows(valid):
    """(tstamp, latitude, longitude, speed, trip_id) rows, speeds over whole trips."""
    by_trip = {}
    for r in valid:
        by_trip.setdefault(r["EVENT_NO_TRIP"], []).append(r)
    rows = []
    for trip, pts in by_trip.items():
        pts.sort(key=lambda r: (r["ACT_TIME"], r["METERS"], r["GPS_LATITUDE"], r["GPS_LONGITUDE"],
                                service_day(r["OPD_DATE"]), r["OPD_DATE"], r["VEHICLE_ID"], r["EVENT_NO_STOP"],
                                r["GPS_SATELLITES"], r["GPS_HDOP"]))
        speeds = [None] * len(pts)
        for i in range(1, len(pts)):
            dm = pts[i]["METERS"] - pts[i - 1]["METERS"]
            dtime = pts[i]["ACT_TIME"] - pts[i - 1]["ACT_TIME"]
            if dtime == 0:
                speeds[i] = None if dm == 0 else math.copysign(math.inf, dm)
            else:
                speeds[i] = dm / dtime
        if len(pts) > 1:
            speeds[0] = speeds[1]
        for r, s in zip(pts, speeds):
            if s is None:
                continue
            ts = dt.datetime.combine(service_day(r["OPD_DATE"]), dt.time()) + dt.timedelta(
                seconds=r["ACT_TIME"])
            rows.append((ts, r["GPS_LATITUDE"], r["GPS_LONGITUDE"], s, trip))
    return rows


def read_rows(root: str, table: str, columns: list[str]) -> list[tuple]:
    import pyarrow.parquet as pq

    data = pq.read_table(f"{root}/{table}.parquet", columns=columns).to_pydict()
    return list(zip(*[data[c] for c in columns]))


def load_inputs(root: str):
    """Roster id set and typed raw records of one table folder."""
    roster = roster_ids(line for (line,) in read_rows(root, "fleet_roster", ["line"]))
    files = read_rows(root, "crumb_files", ["file_path", "body"])
    messages = read_rows(root, "crumb_messages", ["msg_id", "payload"])
    return roster, records(files, messages)
