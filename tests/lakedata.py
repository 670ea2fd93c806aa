"""Small hand-built lake inputs for tests.

All stations, readings and times here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

HOURLY = ("time", "temperature_2m", "relative_humidity_2m", "precipitation", "weather_code",
          "wind_speed_10m")
LOG_SCHEMA = "landing_id long, object_key string, landed_at timestamp, body string"


def reading(time):
    """One hour's values, following from the hour: cool nights, a shower at six."""
    hour = int(time[11:13])
    return (time, 4.0 + hour / 2, 90 - hour, 1.2 if hour == 6 else 0.0, 61 if hour == 6 else 3, 10.0 + hour)


def document(location_id="north_pier", city="Port Alder", state="QX", lat=54.25,
             lon=7.5, fetched_at="2025-03-09T06:30:00+00:00", start="2025-01-01",
             end="2025-01-01", hours=None, **overrides):
    """A RAW document; ``hours`` lists (time, temp, humidity, precip, code, wind),
    by default the first hour of the period."""
    hours = hours if hours is not None else [reading(f"{start}T00:00")]
    hourly = {name: [h[i] for h in hours] for i, name in enumerate(HOURLY)}
    hourly.update(overrides.pop("hourly", {}))
    doc = {
        "_ingestion": {
            "location_id": location_id, "city": city, "state": state, "latitude": lat,
            "longitude": lon, "source": "wx_archive_hourly", "start_date": start,
            "end_date": end, "fetched_at": fetched_at,
        },
        "latitude": lat, "longitude": lon, "utc_offset_seconds": 0, "timezone": "GMT",
        "hourly": hourly,
    }
    doc.update(overrides)
    return json.dumps(doc, ensure_ascii=False)


def key(location_id="north_pier", start="2025-01-01", end="2025-01-01"):
    return (f"raw/wx_archive/period={start}_{end}/location_id={location_id}/wx_archive.json")


T0 = datetime(2025, 2, 1, tzinfo=timezone.utc)


def log(spark, writes):
    """A landing log from (key, body) pairs, landing one minute apart."""
    rows = [(i + 1, k, T0 + timedelta(minutes=i), b) for i, (k, b) in enumerate(writes)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def day_hours(day="2025-01-01", temp=20.0):
    return [(f"{day}T{h:02d}:00", temp + h / 10, 60, 0.0, 1, 5.0) for h in range(24)]
