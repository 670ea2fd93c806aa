"""Brute-force, Spark-free versions of the lake's rules for small inputs.

Written directly from the rules in plain Python (dicts, loops, ``json``), so
that the Spark operators can be checked against an independent version.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

HOURLY = ("time", "temperature_2m", "relative_humidity_2m", "precipitation", "weather_code",
          "wind_speed_10m")
_NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
_HOUR = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def current_objects(log):
    best = {}
    writes = defaultdict(int)
    for w in log:
        k = w["object_key"]
        writes[k] += 1
        rank = (w["landed_at"], w["landing_id"])
        if k not in best or rank > (best[k]["landed_at"], best[k]["landing_id"]):
            best[k] = w
    return {k: dict(w, writes=writes[k], size_bytes=len((w["body"] or "").encode("utf-8")))
            for k, w in best.items()}


def json_ok(body):
    if body is None:
        return False
    try:
        json.loads(body)
        return True
    except (ValueError, RecursionError):
        return False


def is_raw(key):
    last = key.rsplit("/", 1)[-1]
    return key.startswith("raw/") and not last.startswith("_") and not last.startswith(".")


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v)


def to_double(t):
    if t is None:
        return None
    if t.strip() in ("NaN", "Infinity", "-Infinity"):
        return float(t.strip().replace("Infinity", "inf"))
    if _NUM.match(t):
        return float(t)
    return None


def to_int(t):
    d = to_double(t)
    if d is None or math.isnan(d) or math.isinf(d):
        return None
    v = math.trunc(d)
    return v if -(2**31) <= v < 2**31 else None


def to_hour(t):
    if t is None or not _HOUR.match(t):
        return None
    try:
        return datetime.strptime(t, "%Y-%m-%dT%H:%M").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def to_instant(t):
    if t is None or not _ISO.match(t):
        return None
    try:
        return datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def band(t):
    if t is not None and not math.isnan(t):
        if t < 15:
            return "cold"
        if t < 25:
            return "mild"
    return "hot"


def rows_of(obj):
    """Typed rows of one object (with lineage), or [] when it yields none."""
    try:
        doc = json.loads(obj["body"])
    except (ValueError, RecursionError, TypeError):
        return []
    if not isinstance(doc, dict):
        return []
    env, hourly = doc.get("_ingestion"), doc.get("hourly")
    if not isinstance(env, dict) or not isinstance(hourly, dict):
        return []
    arrays = [hourly.get(n) for n in HOURLY]
    if not all(isinstance(a, list) for a in arrays):
        return []
    out = []
    for i in range(max(len(a) for a in arrays)):
        e = [text(a[i]) if i < len(a) else None for a in arrays]
        temp = to_double(e[1])
        out.append({
            "location_id": text(env.get("location_id")),
            "city": text(env.get("city")),
            "state": text(env.get("state")),
            "latitude": to_double(text(env.get("latitude"))),
            "longitude": to_double(text(env.get("longitude"))),
            "observed_at": to_hour(e[0]),
            "temperature_c": temp,
            "humidity_pct": to_int(e[2]),
            "precipitation_mm": to_double(e[3]),
            "weather_code": to_int(e[4]),
            "wind_speed_kmh": to_double(e[5]),
            "ingested_at": to_instant(text(env.get("fetched_at"))),
            "temperature_band": band(temp),
            "_landed_at": obj["landed_at"],
            "_landing_id": obj["landing_id"],
            "_pos": i,
        })
    return out


def typed_rows(log):
    out = []
    for k, obj in current_objects(log).items():
        if is_raw(k):
            out.extend(rows_of(obj))
    return out


def _rank(r):
    ing = r["ingested_at"]
    return (ing is not None, ing or datetime.min.replace(tzinfo=timezone.utc),
            r["_landed_at"], r["_landing_id"], r["_pos"])


def fact(rows):
    best = {}
    for r in rows:
        k = (r["location_id"], r["observed_at"])
        if k not in best or _rank(r) > _rank(best[k]):
            best[k] = r
    out = []
    for r in best.values():
        r = dict(r)
        o = r["observed_at"]
        r["year"], r["month"], r["day"] = (o.year, o.month, o.day) if o else (None, None, None)
        out.append(r)
    return out


def invalid(r):
    for c in ("location_id", "observed_at", "temperature_c", "humidity_pct", "precipitation_mm",
              "weather_code", "wind_speed_kmh"):
        if r[c] is None:
            return True
    return (not 0 <= r["humidity_pct"] <= 100 or not 0 <= r["weather_code"] <= 99
            or r["precipitation_mm"] < 0 or r["wind_speed_kmh"] < 0)


def quality_metrics(rows):
    keys = {(r["location_id"], r["observed_at"]) for r in rows}
    return {"row_count": len(rows), "invalid_count": sum(invalid(r) for r in rows),
            "duplicate_count": len(rows) - len(keys)}


def utc(dt):
    """Normalise a datetime from Spark or Arrow to an aware UTC datetime."""
    if dt is None:
        return None
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


HOUR = timedelta(hours=1)
