"""Fact, dimension and bucket reports agree with brute-force Python versions
computed from the same dirty tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

import brute
from obslake import reports

DATASETS = ["odd", "sf0.001"]


def _num(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, datetime):
        return ("t", brute.utc(v))
    return ("v", v)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def assert_same(got, want, cols, key=None):
    key = key or cols
    g = sorted(([_num(r[c]) for c in cols] for r in got), key=lambda r: str([r[cols.index(k)] for k in key]))
    w = sorted(([_num(r[c]) for c in cols] for r in want), key=lambda r: str([r[cols.index(k)] for k in key]))
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module", params=DATASETS)
def data(request):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    log = brute.load(tables_dir, "raw_landings")
    rows = brute.typed_rows(log)
    fact = brute.fact(rows)
    dim = {(r["location_id"], r["city"], r["state"], r["latitude"], r["longitude"]) for r in fact}
    return tables_dir, log, rows, fact, dim


def _collect(df):
    return [r.asDict() for r in df.collect()]


def _finite(v):
    return v is not None and not math.isnan(v)


def _mean(vals):
    vals = list(vals)
    return sum(vals) / len(vals) if vals else None


def _round(v, n):
    if v is None or math.isnan(v):
        return v
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP))


def test_summary_all_and_day(spark, data):
    tables_dir, _, _, fact, _ = data
    got = reports.summary_all(spark, tables_dir).first()
    temps = [r["temperature_c"] for r in fact if r["temperature_c"] is not None]
    want = _mean(temps)
    assert got.rows_all_periods == len(fact)
    if want is not None and math.isnan(want):
        assert math.isnan(got.avg_temperature_c)
    else:
        assert got.avg_temperature_c == pytest.approx(_round(want, 2), abs=0.011)
    day = [r for r in fact if (r["year"], r["month"], r["day"]) == (2024, 1, 15)]
    got_day = reports.summary_day(spark, tables_dir).first()
    assert got_day.rows_one_day == len(day)


def test_city_month_summary(spark, data):
    tables_dir, _, _, fact, dim = data
    by_station = defaultdict(list)
    for r in fact:
        if (r["year"], r["month"]) == (2024, 1) and r["location_id"] is not None:
            by_station[r["location_id"]].append(r)
    groups = defaultdict(list)
    for d in dim:
        for r in by_station.get(d[0], []):
            groups[d[1]].append(r)
    want = []
    for city, rs in groups.items():
        t = [r["temperature_c"] for r in rs if r["temperature_c"] is not None]
        p = [r["precipitation_mm"] for r in rs if r["precipitation_mm"] is not None]
        want.append({"city": city, "avg_temperature_c": _round(_mean(t), 1) if t else None,
                     "precipitation_mm": _round(sum(p), 1) if p else None})
    got = _collect(reports.city_month_summary(spark, tables_dir))
    assert sorted(r["city"] for r in got) == sorted(w["city"] for w in want)
    w_by = {w["city"]: w for w in want}
    for g in got:
        w = w_by[g["city"]]
        for c in ("avg_temperature_c", "precipitation_mm"):
            assert (g[c] is None) == (w[c] is None)
            if g[c] is not None:
                assert g[c] == pytest.approx(w[c], abs=0.11)
    order = [g["avg_temperature_c"] for g in got if g["avg_temperature_c"] is not None]
    assert order == sorted(order, reverse=True)


def test_grouped_fact_counts(spark, data):
    tables_dir, _, _, fact, _ = data
    counts = defaultdict(int)
    bands = defaultdict(int)
    days = defaultdict(int)
    codes = defaultdict(int)
    months = defaultdict(int)
    for r in fact:
        counts[r["location_id"]] += 1
        bands[(r["year"], r["month"], r["temperature_band"])] += 1
        days[(r["year"], r["month"], r["day"])] += 1
        codes[(r["year"], r["month"], r["weather_code"])] += 1
        months[(r["year"], r["month"])] += 1
    assert_same(_collect(reports.group_counts(spark, tables_dir)),
                [{"location_id": k, "rows": v} for k, v in counts.items()], ["location_id", "rows"])
    assert_same(_collect(reports.band_distribution(spark, tables_dir)),
                [{"year": k[0], "month": k[1], "temperature_band": k[2], "rows": v}
                 for k, v in bands.items()], ["year", "month", "temperature_band", "rows"])
    n = len(fact)
    assert_same(_collect(reports.partition_profile(spark, tables_dir)),
                [{"year": k[0], "month": k[1], "day": k[2], "rows": v, "share": v / n}
                 for k, v in days.items()], ["year", "month", "day", "rows", "share"])
    assert_same(_collect(reports.weather_code_mix(spark, tables_dir)),
                [{"year": k[0], "month": k[1], "weather_code": k[2], "rows": v,
                  "share": v / months[(k[0], k[1])]} for k, v in codes.items()],
                ["year", "month", "weather_code", "rows", "share"])
    present = {date(*k) for k in days if k[0] is not None}
    missing = [{"day": date(2024, 1, 1) + timedelta(days=i)} for i in range(366)
               if date(2024, 1, 1) + timedelta(days=i) not in present]
    assert_same(_collect(reports.partition_coverage(spark, tables_dir)), missing, ["day"])


def _stats(rs):
    t = [r["temperature_c"] for r in rs if _finite(r["temperature_c"])]
    p = [r["precipitation_mm"] for r in rs if r["precipitation_mm"] is not None]
    return (min(t) if t else None, max(t) if t else None, _mean(t), sum(p) if p else None)


def test_station_city_state_summaries(spark, data):
    tables_dir, _, _, fact, _ = data
    timed = [r for r in fact if r["observed_at"] is not None]
    sd, cd, lm, sm = (defaultdict(list) for _ in range(4))
    for r in timed:
        d = r["observed_at"].date()
        sd[(r["location_id"], d)].append(r)
        cd[(r["city"], d)].append(r)
        lm[(r["location_id"], r["year"], r["month"])].append(r)
        sm[(r["state"], r["year"], r["month"])].append(r)
    want = []
    for (loc, d), rs in sd.items():
        mn, mx, avg, p = _stats(rs)
        want.append({"location_id": loc, "day": d, "hours": len(rs), "min_temperature_c": mn,
                     "max_temperature_c": mx, "avg_temperature_c": avg, "precipitation_mm": p})
    assert_same(_collect(reports.station_day_summary(spark, tables_dir)), want, list(want[0]),
                key=["location_id", "day"])
    want = []
    for (city, d), rs in cd.items():
        _, _, avg, p = _stats(rs)
        want.append({"city": city, "day": d,
                     "stations": len({r["location_id"] for r in rs if r["location_id"]}),
                     "hours": len(rs), "avg_temperature_c": avg, "precipitation_mm": p})
    assert_same(_collect(reports.daily_city_summary(spark, tables_dir)), want, list(want[0]),
                key=["city", "day"])
    want = []
    for (loc, y, m), rs in lm.items():
        mn, mx, avg, p = _stats(rs)
        wet = sum(1 for r in rs if r["precipitation_mm"] is not None and r["precipitation_mm"] > 0)
        want.append({"location_id": loc, "year": y, "month": m, "hours": len(rs),
                     "min_temperature_c": mn, "max_temperature_c": mx, "avg_temperature_c": avg,
                     "precipitation_mm": p, "wet_hours": wet})
    assert_same(_collect(reports.monthly_location_summary(spark, tables_dir)), want,
                list(want[0]), key=["location_id", "year", "month"])
    want = []
    for (st, y, m), rs in sm.items():
        _, _, avg, p = _stats(rs)
        want.append({"state": st, "year": y, "month": m,
                     "stations": len({r["location_id"] for r in rs if r["location_id"]}),
                     "hours": len(rs), "avg_temperature_c": avg, "precipitation_mm": p})
    assert_same(_collect(reports.state_month_summary(spark, tables_dir)), want, list(want[0]),
                key=["state", "year", "month"])


def test_dimension_reports(spark, data):
    tables_dir, _, _, fact, dim = data
    cols = ["location_id", "city", "state", "latitude", "longitude"]
    assert_same(_collect(reports.location_dimension(spark, tables_dir)),
                [dict(zip(cols, d)) for d in dim], cols)
    per = defaultdict(list)
    for d in dim:
        per[d[0]].append(d)
    want = [{"location_id": k, "variants": len(v), "cities": len({d[1] for d in v if d[1]}),
             "coordinates": len({(d[3], d[4]) for d in v})} for k, v in per.items() if len(v) > 1]
    assert_same(_collect(reports.dimension_conflicts(spark, tables_dir)), want,
                ["location_id", "variants", "cities", "coordinates"])
    cities = defaultdict(list)
    for d in dim:
        if d[1] is not None:
            cities[d[1]].append(d)
    want = [{"city": c, "stations": len({d[0] for d in v if d[0]}),
             "states": len({d[2] for d in v if d[2]})}
            for c, v in cities.items() if len({d[0] for d in v if d[0]}) > 1]
    assert_same(_collect(reports.shared_city_names(spark, tables_dir)), want,
                ["city", "stations", "states"])
    master = {r["location_id"]: r for r in brute.load(tables_dir, "locations")}
    want = []
    for d in dim:
        m = master.get(d[0])
        if m is None:
            want.append(dict(zip(cols, d), issue="unknown"))
        elif any(x is None or x != m[c] for x, c in zip(d[1:], cols[1:])):
            want.append(dict(zip(cols, d), issue="differs"))
    assert_same(_collect(reports.master_mismatch(spark, tables_dir)), want, cols + ["issue"])
    latest = {}
    for r in fact:
        rank = (r["ingested_at"] is not None, r["ingested_at"] or datetime.min.replace(tzinfo=timezone.utc),
                r["observed_at"] is not None, r["observed_at"] or datetime.min.replace(tzinfo=timezone.utc))
        if r["location_id"] not in latest or rank > latest[r["location_id"]][0]:
            latest[r["location_id"]] = (rank, r)
    want = [{c: r[c] for c in cols} for _, r in latest.values()]
    assert_same(_collect(reports.location_dimension_latest(spark, tables_dir)), want, cols)


def test_top_k_and_per_group_best(spark, data):
    tables_dir, _, _, fact, _ = data
    hot = sorted((r for r in fact if _finite(r["temperature_c"])),
                 key=lambda r: (-r["temperature_c"], r["location_id"] is None, r["location_id"] or "",
                                r["observed_at"] is None, r["observed_at"] or datetime.min.replace(tzinfo=timezone.utc)))[:10]
    want = [{"rank": i + 1, "location_id": r["location_id"], "observed_at": r["observed_at"],
             "temperature_c": r["temperature_c"]} for i, r in enumerate(hot)]
    got = _collect(reports.hottest_hours(spark, tables_dir))
    assert_same(got, want, ["rank", "location_id", "observed_at", "temperature_c"])
    best = {}
    for r in fact:
        if not _finite(r["wind_speed_kmh"]):
            continue
        rank = (-r["wind_speed_kmh"], r["location_id"] is None, r["location_id"] or "",
                r["observed_at"] is None, r["observed_at"] or datetime.min.replace(tzinfo=timezone.utc))
        if r["state"] not in best or rank < best[r["state"]][0]:
            best[r["state"]] = (rank, r)
    cols = ["state", "location_id", "observed_at", "wind_speed_kmh"]
    assert_same(_collect(reports.peak_wind_by_state(spark, tables_dir)),
                [{c: r[c] for c in cols} for _, r in best.values()], cols)
    latest = {}
    for r in fact:
        if r["location_id"] is None or r["observed_at"] is None:
            continue
        if r["location_id"] not in latest or r["observed_at"] > latest[r["location_id"]]["observed_at"]:
            latest[r["location_id"]] = r
    cols = ["location_id", "observed_at", "temperature_c", "humidity_pct", "precipitation_mm",
            "weather_code", "wind_speed_kmh", "temperature_band"]
    assert_same(_collect(reports.latest_conditions(spark, tables_dir)),
                [{c: r[c] for c in cols} for r in latest.values()], cols)


def test_time_series_windows(spark, data):
    tables_dir, _, _, fact, _ = data
    series = defaultdict(dict)
    for r in fact:
        if r["location_id"] is not None and r["observed_at"] is not None:
            series[r["location_id"]][r["observed_at"]] = r
    roll, change, gaps = [], [], []
    for loc, hours in series.items():
        for t, r in hours.items():
            window = [x for u, x in hours.items() if t - timedelta(hours=24) < u <= t]
            p = [x["precipitation_mm"] for x in window if x["precipitation_mm"] is not None]
            roll.append({"location_id": loc, "observed_at": t, "precipitation_24h": sum(p) if p else None,
                         "rows_in_window": len(window)})
            prev = hours.get(t - timedelta(hours=1))
            a, b = r["temperature_c"], prev["temperature_c"] if prev else None
            change.append({"location_id": loc, "observed_at": t, "temperature_c": a,
                           "temperature_change": None if a is None or b is None else a - b})
        whole = sorted(t for t in hours if t.minute == 0 and t.second == 0 and t.microsecond == 0)
        for x, y in zip(whole, whole[1:]):
            if y - x > timedelta(hours=1):
                gaps.append({"location_id": loc, "gap_start": x + timedelta(hours=1),
                             "gap_end": y - timedelta(hours=1),
                             "hours": int((y - x) / timedelta(hours=1)) - 1})
    cols = ["location_id", "observed_at", "precipitation_24h", "rows_in_window"]
    assert_same(_collect(reports.rolling_precipitation_24h(spark, tables_dir)), roll, cols,
                key=["location_id", "observed_at"])
    cols = ["location_id", "observed_at", "temperature_c", "temperature_change"]
    assert_same(_collect(reports.hourly_temperature_change(spark, tables_dir)), change, cols,
                key=["location_id", "observed_at"])
    cols = ["location_id", "gap_start", "gap_end", "hours"]
    assert_same(_collect(reports.hourly_gaps(spark, tables_dir)), gaps, cols)


def test_anomalies_and_revisions(spark, data):
    tables_dir, _, rows, fact, _ = data
    groups = defaultdict(list)
    for r in fact:
        if r["location_id"] and r["observed_at"] and _finite(r["temperature_c"]):
            groups[(r["location_id"], r["year"], r["month"])].append(r)
    want = []
    for rs in groups.values():
        t = [r["temperature_c"] for r in rs]
        mean = sum(t) / len(t)
        sd = math.sqrt(sum((x - mean) ** 2 for x in t) / len(t))
        for r in rs:
            if sd > 0 and abs(r["temperature_c"] - mean) > 3 * sd:
                want.append({"location_id": r["location_id"], "observed_at": r["observed_at"],
                             "temperature_c": r["temperature_c"], "group_mean": mean,
                             "z_score": (r["temperature_c"] - mean) / sd})
    got = _collect(reports.temperature_anomalies(spark, tables_dir))
    assert_same(got, want, ["location_id", "observed_at", "temperature_c", "group_mean", "z_score"],
                key=["location_id", "observed_at"])

    def version(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                     for v in (r["temperature_c"], r["humidity_pct"], r["precipitation_mm"],
                               r["weather_code"], r["wind_speed_kmh"]))

    def temp_rank(t):
        return (0, 0.0) if t is None else ((2, 0.0) if math.isnan(t) else (1, t))

    per = defaultdict(list)
    for r in rows:
        if r["location_id"] and r["observed_at"] and r["ingested_at"]:
            per[(r["location_id"], r["observed_at"])].append(r)
    want = []
    for (loc, t), rs in per.items():
        vs = {version(r) for r in rs}
        if len(vs) < 2:
            continue
        first = min(rs, key=lambda r: (r["ingested_at"], temp_rank(r["temperature_c"])))
        last = max(rs, key=lambda r: (r["ingested_at"], temp_rank(r["temperature_c"])))
        want.append({"location_id": loc, "observed_at": t, "versions": len(vs),
                     "first_temperature_c": first["temperature_c"],
                     "last_temperature_c": last["temperature_c"]})
    cols = ["location_id", "observed_at", "versions", "first_temperature_c", "last_temperature_c"]
    assert_same(_collect(reports.revised_hours(spark, tables_dir)), want, cols,
                key=["location_id", "observed_at"])


def test_quality_by_day_and_wet_hours(spark, data):
    tables_dir, _, rows, fact, _ = data
    per = defaultdict(list)
    for r in rows:
        per[r["observed_at"].date() if r["observed_at"] else None].append(r)
    want = []
    for d, rs in per.items():
        keys = {(r["location_id"], r["observed_at"]) for r in rs}
        want.append({"day": d, "row_count": len(rs), "invalid_count": sum(brute.invalid(r) for r in rs),
                     "duplicate_count": len(rs) - len(keys)})
    assert_same(_collect(reports.quality_by_day(spark, tables_dir)), want,
                ["day", "row_count", "invalid_count", "duplicate_count"])
    want = [{"location_id": r["location_id"], "observed_at": r["observed_at"],
             "precipitation_mm": r["precipitation_mm"], "weather_code": r["weather_code"],
             "bucket": r["observed_at"].hour // 6 if r["observed_at"] else None}
            for r in fact if _finite(r["precipitation_mm"]) and r["precipitation_mm"] > 0]
    assert_same(_collect(reports.wet_hours(spark, tables_dir)), want,
                ["location_id", "observed_at", "precipitation_mm", "weather_code", "bucket"])


def test_document_reports(spark, data):
    tables_dir, log, _, _, _ = data
    objects = {k: o for k, o in brute.current_objects(log).items() if brute.is_raw(k)}
    since = datetime(2024, 12, 1, tzinfo=timezone.utc)
    days = set()
    incomplete = []
    for k, o in objects.items():
        rs = brute.rows_of(o)
        if o["landed_at"] > since:
            days |= {r["observed_at"].date() for r in rs if r["observed_at"]}
        if not rs:
            continue
        import json as _json

        env = _json.loads(o["body"])["_ingestion"]

        def d(x):
            try:
                return date.fromisoformat(x) if isinstance(x, str) and len(x) == 10 else None
            except ValueError:
                return None

        s, e = d(env.get("start_date")), d(env.get("end_date"))
        expected = 24 * ((e - s).days + 1) if s and e and e >= s else None
        lo = datetime(s.year, s.month, s.day, tzinfo=timezone.utc) if s else None
        hi = datetime(e.year, e.month, e.day, tzinfo=timezone.utc) + timedelta(days=1) if e else None
        valid = len({r["observed_at"] for r in rs if r["observed_at"] and lo and hi
                     and lo <= r["observed_at"] < hi})
        if expected is None or expected != len(rs) or expected != valid:
            incomplete.append({"object_key": k, "expected_hours": expected, "rows": len(rs),
                               "valid_hours": valid})
    assert_same(_collect(reports.affected_days(spark, tables_dir)), [{"day": x} for x in days],
                ["day"])
    assert_same(_collect(reports.document_completeness(spark, tables_dir)), incomplete,
                ["object_key", "expected_hours", "rows", "valid_hours"])


def test_preview_renders_text(spark, data):
    tables_dir, _, _, fact, _ = data
    out = _collect(reports.result_preview(spark, tables_dir))
    assert out[0]["position"] == 1 and out[0]["values"][0] == "location_id"
    body = sorted((r for r in out if r["position"] > 1), key=lambda r: r["position"])
    first = sorted(fact, key=lambda r: (r["location_id"] is not None, r["location_id"] or "",
                                        r["observed_at"] is not None,
                                        r["observed_at"] or datetime.min.replace(tzinfo=timezone.utc)))[:9]
    assert len(body) == min(9, len(fact))
    for r, f in zip(body, first):
        assert r["values"][0] == f["location_id"]
        o = f["observed_at"]
        assert r["values"][1] == (o.strftime("%Y-%m-%d %H:%M:%S") if o else None)


def test_quality_by_station_sums_to_totals(spark, data):
    tables_dir, _, rows, _, _ = data
    per = defaultdict(list)
    for r in rows:
        per[r["location_id"]].append(r)
    want = []
    for loc, rs in per.items():
        keys = {(r["location_id"], r["observed_at"]) for r in rs}
        bad = sum(brute.invalid(r) for r in rs)
        want.append({"location_id": loc, "row_count": len(rs), "invalid_count": bad,
                     "duplicate_count": len(rs) - len(keys), "invalid_share": bad / len(rs)})
    assert_same(_collect(reports.quality_by_station(spark, tables_dir)), want, list(want[0]),
                key=["location_id"])


def test_station_completeness_agrees_with_gaps(spark, data):
    tables_dir, _, _, fact, _ = data
    got = {r.location_id: r for r in reports.station_completeness(spark, tables_dir).collect()}
    gaps = defaultdict(int)
    for g in reports.hourly_gaps(spark, tables_dir).collect():
        gaps[g.location_id] += g.hours
    for loc, r in got.items():
        assert r.missing_hours == gaps[loc]
        assert r.expected_hours == r.present_hours + r.missing_hours
    hours = defaultdict(set)
    for f in fact:
        o = f["observed_at"]
        if f["location_id"] and o and o.minute == 0 and o.second == 0 and o.microsecond == 0:
            hours[f["location_id"]].add(o)
    assert {k: len(v) for k, v in hours.items()} == {k: r.present_hours for k, r in got.items()}


def test_approximate_reports_within_their_error(spark, data):
    tables_dir, _, rows, fact, _ = data
    months = defaultdict(list)
    for r in fact:
        if _finite(r["temperature_c"]) and r["observed_at"]:
            months[(r["year"], r["month"])].append(r["temperature_c"])
    got = {(r.year, r.month): r for r in reports.temperature_quantiles_monthly(spark, tables_dir).collect()}
    assert set(got) == set(months)
    for k, vals in months.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.25, got[k].p25), (0.5, got[k].p50), (0.75, got[k].p75)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9
    keys = defaultdict(set)
    count = defaultdict(int)
    for r in rows:
        if r["observed_at"]:
            m = (r["observed_at"].year, r["observed_at"].month)
            keys[m].add((r["location_id"], r["observed_at"]))
            count[m] += 1
    est = {(r.year, r.month): r for r in reports.distinct_station_hours_approx(spark, tables_dir).collect()}
    assert set(est) == set(keys)
    for m, k in keys.items():
        assert est[m].rows == count[m]
        assert abs(est[m].station_hours_estimate - len(k)) <= 0.02 * len(k)


def test_write_and_fetch_time_reports(spark, data):
    import json as _json

    tables_dir, log, _, _, _ = data

    def fetched(body):
        try:
            v = _json.loads(body)
        except (ValueError, TypeError):
            return None
        if not isinstance(v, dict) or not isinstance(v.get("_ingestion"), dict):
            return None
        return brute.to_instant(brute.text(v["_ingestion"].get("fetched_at")))

    want = []
    for w in log:
        f = fetched(w["body"])
        if f is not None:
            lag = (brute.utc(w["landed_at"]) - f).total_seconds() / 3600
            if lag > 24:
                want.append({"landing_id": w["landing_id"], "object_key": w["object_key"],
                             "fetched_at": f, "landed_at": w["landed_at"], "lag_hours": lag})
    cols = ["landing_id", "object_key", "fetched_at", "landed_at", "lag_hours"]
    assert_same(_collect(reports.late_landings(spark, tables_dir)), want, cols, key=["landing_id"])

    per = defaultdict(list)
    for w in log:
        per[w["object_key"]].append(w)
    want = []
    low = datetime.min.replace(tzinfo=timezone.utc)
    for k, ws in per.items():
        cur = max(ws, key=lambda w: (w["landed_at"], w["landing_id"]))
        cf = fetched(cur["body"])
        newest = max(ws, key=lambda w: (fetched(w["body"]) is not None, fetched(w["body"]) or low,
                                        w["landing_id"]))
        nf = fetched(newest["body"])
        if (cf is not None and nf is not None and cf < nf) or (cf is None and nf is not None):
            want.append({"object_key": k, "current_landing_id": cur["landing_id"],
                         "current_fetched_at": cf, "newest_landing_id": newest["landing_id"],
                         "newest_fetched_at": nf})
    cols = ["object_key", "current_landing_id", "current_fetched_at", "newest_landing_id",
            "newest_fetched_at"]
    assert_same(_collect(reports.older_write_wins(spark, tables_dir)), want, cols,
                key=["object_key"])


def test_schema_contract_and_orphans(spark, data):
    import json as _json
    from urllib.parse import unquote_to_bytes

    tables_dir, log, _, _, _ = data
    want = []
    for k, o in brute.current_objects(log).items():
        if not brute.is_raw(k):
            continue
        try:
            v = _json.loads(o["body"])
        except (ValueError, TypeError):
            want.append({"object_key": k, "problem": "unparseable", "missing": []})
            continue
        if not isinstance(v, dict):
            want.append({"object_key": k, "problem": "not_object", "missing": []})
            continue
        missing = []
        if not isinstance(v.get("_ingestion"), dict):
            missing.append("_ingestion")
        h = v.get("hourly")
        if not isinstance(h, dict):
            missing.append("hourly")
        else:
            missing += [f"hourly.{n}" for n in brute.HOURLY if not isinstance(h.get(n), list)]
        if missing:
            want.append({"object_key": k, "problem": "missing", "missing": sorted(missing)})
        elif len({len(h[n]) for n in brute.HOURLY}) > 1:
            want.append({"object_key": k, "problem": "ragged", "missing": []})
    got = {r.object_key: (r.problem, list(r.missing)) for r in reports.schema_contract(spark, tables_dir).collect()}
    assert got == {w["object_key"]: (w["problem"], w["missing"]) for w in want}

    written = {w["object_key"] for w in log}
    events = brute.load(tables_dir, "object_events")
    seen, want = set(), set()
    for m in events:
        if m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        for i, rec in enumerate(m["records"], start=1):
            raw = rec["s3"]["object"]["key"]
            try:
                k = unquote_to_bytes(raw.replace("+", " ")).decode("utf-8")
            except UnicodeDecodeError:
                k = raw
            if k not in written:
                want.add((m["message_id"], i, k, rec["eventName"]))
    got = {(r.message_id, r.record_index, r.object_key, r.event_name)
           for r in reports.orphan_notifications(spark, tables_dir).collect()}
    assert got == want


def test_fact_dimension_join_multiplies_by_dimension_rows(spark, data):
    tables_dir, _, _, fact, dim = data
    per = defaultdict(list)
    for d in dim:
        per[d[0]].append(d)
    cols = ["location_id", "observed_at", "temperature_c", "year", "month", "day", "city", "state",
            "latitude", "longitude"]
    want = []
    for r in fact:
        if r["location_id"] is None:
            continue
        for d in per[r["location_id"]]:
            want.append(dict({c: r[c] for c in cols[:6]}, city=d[1], state=d[2], latitude=d[3],
                             longitude=d[4]))
    df = reports.fact_dimension_join(spark, tables_dir)
    assert df.columns == ["location_id", "observed_at", "temperature_c", "humidity_pct",
                          "precipitation_mm", "weather_code", "wind_speed_kmh", "ingested_at",
                          "temperature_band", "year", "month", "day", "city", "state",
                          "latitude", "longitude"]
    assert_same(_collect(df), want, cols)


def test_fetch_outcomes_replay_attempts(spark, data):
    import json as _json

    tables_dir = data[0]
    stations = [r["location_id"] for r in brute.load(tables_dir, "locations")]
    runs = brute.load(tables_dir, "load_runs")
    periods = {(r["start_date"], r["end_date"]) for r in runs if r["state"] == "queued"}
    replies = {}
    for r in sorted(brute.load(tables_dir, "source_responses"), key=lambda r: r["response_id"]):
        replies.setdefault((r["location_id"], r["start_date"], r["end_date"], r["attempt"]), r)

    def ok(r):
        if r is None or r["status_code"] != 200:
            return False
        try:
            v = _json.loads(r["body"])
        except (ValueError, TypeError):
            return False
        return isinstance(v, dict) and "hourly" in v

    want = []
    for s in stations:
        for start, end in periods:
            attempts, landed, status = 3, False, None
            for a in (1, 2, 3):
                r = replies.get((s, start, end, a))
                status = r["status_code"] if r else None
                if ok(r):
                    attempts, landed = a, True
                    break
            want.append({"location_id": s, "start_date": start, "end_date": end,
                         "attempts": attempts, "landed": landed, "status_code": status})
    cols = ["location_id", "start_date", "end_date", "attempts", "landed", "status_code"]
    assert_same(_collect(reports.fetch_outcomes(spark, tables_dir)), want, cols,
                key=["location_id", "start_date", "end_date"])


def test_positions_and_day_count_agree_with_fact(spark, data):
    tables_dir, _, rows, fact, _ = data
    pos = reports.series_positions(spark, tables_dir)
    assert pos.count() == len(rows)
    temps = sorted((brute.to_double(r.temperature_2m) for r in pos.collect()),
                   key=lambda v: (v is None, str(v)))
    want = sorted((r["temperature_c"] for r in rows), key=lambda v: (v is None, str(v)))
    assert [str(v) for v in temps] == [str(v) for v in want]
    day = reports.partition_row_count(spark, tables_dir).first()
    assert day.rows == sum(1 for r in fact if (r["year"], r["month"], r["day"]) == (2024, 1, 15))


def test_coordinate_history(spark, data):
    tables_dir, _, rows, _, _ = data
    per = defaultdict(list)
    for r in rows:
        per[(r["location_id"], r["latitude"], r["longitude"])].append(r)
    want = []
    for (loc, lat, lon), rs in per.items():
        times = [r["ingested_at"] for r in rs if r["ingested_at"] is not None]
        want.append({"location_id": loc, "latitude": lat, "longitude": lon,
                     "first_ingested_at": min(times) if times else None,
                     "last_ingested_at": max(times) if times else None, "rows": len(rs),
                     "hours": len({r["observed_at"] for r in rs if r["observed_at"]})})
    assert_same(_collect(reports.coordinate_history(spark, tables_dir)), want, list(want[0]),
                key=["location_id", "latitude", "longitude"])
