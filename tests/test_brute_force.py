"""Jobs without reference SQL against plain-Python versions of their rules, row by row.

The Python versions follow the rules as stated: ``bytes.decode(errors='ignore')``,
``re`` with Unicode word characters, ``str.strip()`` and ``json.loads``.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import duckdb
import pytest

from logtide.plans import logs, topic

LINE = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}), (\w+)\s+(\w+)(?:\s+(.*))?$", re.S)
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")
FIELDS = ["timestamp", "event_id", "event_type", "service_name", "severity", "message"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, table, cols):
    quoted = ", ".join(f'"{c}"' for c in cols)
    return duckdb.sql(f"SELECT {quoted} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def parse_line(line: str):
    m = LINE.match(line)
    if m and m.group(1).isascii():
        return "WINDOWS_LOG", m.group(1), m.group(2).upper(), m.group(3), (m.group(4) or "").strip(), line.strip()
    return "UNPARSED_LOG", "2026-11-01T00:00:00", "UNKNOWN", "unknown", line.strip(), line.strip()


def test_parse_log_lines(spark, folder):
    expected = {(fp, n): parse_line(bytes(v).decode("utf-8", errors="ignore"))
                for fp, n, v in _rows(folder, "log_lines", ["file_path", "line_no", "value"])}
    got = {(r.file_path, r.line_no): (r.event_type, r.timestamp_text, r.severity, r.service_name, r.message, r.raw_log)
           for r in logs.parse_log_lines(spark, folder).collect()}
    assert got == expected


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(value):
    if not value:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    details = obj.get("details")
    details = {k: as_text(x) for k, x in details.items()} if isinstance(details, dict) else None
    return {**{f: as_text(obj.get(f)) for f in FIELDS}, "details": details}


def event_time(text):
    m = TIME.match(text or "")
    if not m or not text.isascii():
        return None
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}:{m.group(3)}:{m.group(4)}")
    except ValueError:
        return None
    frac = m.group(5) or ""
    t = t.replace(microsecond=int((frac[1:] + "000000")[:6]) if frac else 0)
    zone = m.group(6)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def as_double(t):
    if t is None:
        return None
    if t.strip() == "NaN":
        return "nan"
    return float(t) if t.isascii() and DECIMAL.match(t) else None


def as_int(t):
    m = INTEGER.match(t or "")
    if not m or not t.isascii():
        return None
    x = int(m.group(1))
    return x if -2 ** 31 <= x < 2 ** 31 else None


def _nan(x):
    return "nan" if isinstance(x, float) and math.isnan(x) else x


def test_decode_normalize_and_metrics(spark, folder):
    expected = {(p, o): decode(v) for p, o, v in _rows(folder, "topic_messages", ["partition", "offset", "value"])}
    decoded = {(r.partition, r.offset): r for r in topic.decode_events(spark, folder).collect()}
    typed = {(r.partition, r.offset): r.timestamp for r in topic.normalize_events(spark, folder).collect()}
    metrics = {(r.partition, r.offset): tuple(map(_nan, r[2:])) for r in topic.extract_metrics(spark, folder).collect()}
    assert set(decoded) == set(expected)
    for key, want in expected.items():
        want = want or {**{f: None for f in FIELDS}, "details": None}
        got = decoded[key]
        assert {**{f: got[f] for f in FIELDS}, "details": got["details"]} == want, key
        assert typed[key] == event_time(want["timestamp"]), key
        d = want["details"] or {}
        assert metrics[key] == (as_double(d.get("cpu_usage")), as_int(d.get("memory_usage_mb")),
                                as_double(d.get("disk_io_rate")), as_int(d.get("network_latency_ms")),
                                d.get("user_id")), key


def quarantine_reason(value):
    if not value:
        return "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("event_id"), str):
        return "no_event_id"
    if not isinstance(obj.get("timestamp"), str) or event_time(obj["timestamp"]) is None:
        return "bad_timestamp"
    if obj.get("details") is not None and not isinstance(obj["details"], dict):
        return "bad_details"
    return None


def test_quarantine_reasons(spark, folder):
    expected = {(p, o): quarantine_reason(v)
                for p, o, v in _rows(folder, "topic_messages", ["partition", "offset", "value"])}
    expected = {k: r for k, r in expected.items() if r}
    got = {(r.partition, r.offset): r.reason for r in topic.quarantine_bad_payloads(spark, folder).collect()}
    assert got == expected


def _decoded_messages(folder):
    rows = _rows(folder, "topic_messages", ["partition", "offset", "timestamp", "value"])
    return [(p, o, ts, decode(v)) for p, o, ts, v in rows]


def _utc_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_restart_resume(spark, folder):
    saved = {(s, p): n for s, p, n in _rows(folder, "sink_offsets", ["sink", "partition", "next_offset"])}
    expected = set()
    for p, o, _, d in _decoded_messages(folder):
        for sink in ("hot_tier", "cold_tier"):
            if o >= saved.get((sink, p), 0):
                expected.add((sink, p, o, d["event_id"] if d else None))
    got = [tuple(r) for r in topic.restart_resume(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_late_arrival_report(spark, folder):
    groups = {}
    for _, _, broker, d in _decoded_messages(folder):
        t = event_time(d["timestamp"]) if d else None
        if t is None:
            continue
        lag = (_utc_naive(broker) - t).total_seconds()
        g = groups.setdefault((d["service_name"], t.date()), [0, 0, None])
        g[0] += 1
        g[1] += lag > 600
        g[2] = lag if g[2] is None else max(g[2], lag)
    got = {(r.service_name, r.day): [r.messages, r.late_messages, r.max_lag_seconds]
           for r in topic.late_arrival_report(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, (n, late, lag) in groups.items():
        assert got[k][:2] == [n, late] and math.isclose(got[k][2], lag, abs_tol=1e-6), k


def test_detail_keys_and_cast_failures(spark, folder):
    keys, metric = {}, {m: [0, 0] for m in ("cpu_usage", "memory_usage_mb", "disk_io_rate", "network_latency_ms")}
    for _, _, _, d in _decoded_messages(folder):
        details = (d or {}).get("details")
        if not details:
            continue
        for k, v in details.items():
            e = keys.setdefault(k, [0, 0, set()])
            e[0] += 1
            e[1] += v is not None
            if d["service_name"] is not None:
                e[2].add(d["service_name"])
        for m, counts in metric.items():
            v = details.get(m)
            if v is not None:
                counts[0] += 1
                parsed = as_double(v) if m in ("cpu_usage", "disk_io_rate") else as_int(v)
                counts[1] += parsed is None
    got = {r.detail_key: [r.messages, r.non_null, r.services] for r in topic.detail_key_inventory(spark, folder).collect()}
    assert got == {k: [a, b, len(c)] for k, (a, b, c) in keys.items()}
    failures = {r.metric: [r.present, r.failed] for r in topic.metric_cast_failures(spark, folder).collect()}
    assert failures == metric


def test_log_quality_reports(spark, folder):
    files, hosts = {}, {}
    for fp, _, v in _rows(folder, "log_lines", ["file_path", "line_no", "value"]):
        kind, ts, sev, *_ = parse_line(bytes(v).decode("utf-8", errors="ignore"))
        f = files.setdefault(fp, [0, 0])
        f[0] += 1
        f[1] += kind == "UNPARSED_LOG"
        h = hosts.setdefault(fp.rsplit("/", 2)[-2], [set(), 0, 0, 0, []])
        h[0].add(fp)
        h[1] += 1
        h[2] += kind == "UNPARSED_LOG"
        if kind == "WINDOWS_LOG":
            h[3] += sev in ("ERROR", "CRITICAL")
            t = event_time(ts)
            if t is not None:
                h[4].append(t)
    got = {r.file_path: [r.lines, r.unparsed, r.unparsed_share] for r in logs.unparsed_rate_by_file(spark, folder).collect()}
    assert got == {k: [n, u, u / n] for k, (n, u) in files.items()}
    got = {r.host: (r.files, r.lines, r.unparsed, r.errors, r.first_seen, r.last_seen)
           for r in logs.host_log_summary(spark, folder).collect()}
    assert got == {k: (len(f), n, u, e, min(ts) if ts else None, max(ts) if ts else None)
                   for k, (f, n, u, e, ts) in hosts.items()}


def _within_rank(values, q, got, tolerance=0.01):
    """``got`` is one of the values whose 1-based rank lies within tolerance * n of q * n.

    Ranks are whole numbers, so for small n the band is widened to one rank:
    with n = 30 and q = 0.95 no rank lies within 0.3 of 28.5.
    """
    values = sorted(values)
    n = len(values)
    band = max(tolerance * n, 1.0)
    return any(abs(i + 1 - q * n) <= band and v == got for i, v in enumerate(values))


def test_approximate_reports_within_bounds(spark, folder):
    from logtide.plans import archive, dashboard
    rows = _rows(folder, "archive_events", ["service_name", "network_latency_ms", "user_id"])
    latency, users = {}, {}
    for s, lat, u in rows:
        if s is None:
            continue
        if lat is not None:
            latency.setdefault(s, []).append(float(lat))
        if u is not None:
            users.setdefault(s, set()).add(u)
    for r in archive.metric_percentiles_by_service(spark, folder).collect():
        vals = latency[r.service_name]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(vals, q, got), (r.service_name, q)
    estimates = {r.service_name: r.users for r in archive.distinct_users_by_service(spark, folder).collect()}
    assert set(estimates) == set(users)
    errors = [abs(estimates[s] - len(u)) / len(u) for s, u in users.items()]
    assert max(errors) <= 0.25 and sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    scores = [s for (s,) in _rows(folder, "hot_events", ["ai_score"]) if s is not None and not math.isnan(s)]
    for r in dashboard.approx_score_quantiles(spark, folder).collect():
        assert _within_rank(scores, r.quantile, r.ai_score), r.quantile
