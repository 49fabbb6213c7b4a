"""Operators on small hand-written inputs with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from logtide.functions import text
from logtide.functions.casts import parse_log_time
from logtide.operators import codec, enrich, parse, scoring, selection
from logtide.operators import aggregates as agg
from logtide.schema import ENRICHED_SCHEMA, WIRE_SCHEMA
from logtide.sources.logs import read_log_lines

UTC = dt.timezone.utc

# Made-up log lines covering the line format's edge cases.
LINES = [
    ("2024-03-01 10:00:05, Info                  CBS    Session opened", ("INFO", "CBS", "Session opened")),
    ("2024-03-01 10:00:41, Warning CSI  store is slow \t", ("WARNING", "CSI", "store is slow")),
    ("2024-03-01 10:03:00, error CBS code=5, retry later", ("ERROR", "CBS", "code=5, retry later")),
    ("2024-03-01 10:03:00, error CBS code=5, retry later", ("ERROR", "CBS", "code=5, retry later")),
    ("2024-03-01 10:03:10, Critical CSI", ("CRITICAL", "CSI", "")),
    ("2024-03-01 10:03:20, Error auth-service denied", None),
    ("2024-13-45 99:00:00, Info CBS impossible date", ("INFO", "CBS", "impossible date")),
    (" 2024-03-01 10:04:00, Info CBS leading blank", None),
    ("2024-03-01 10:04:00 Info CBS no comma", None),
    ("   at frame 3 of a stack trace", None),
    ("", None),
    ("2024-03-01 10:05:00, Info Café opened", ("INFO", "Café", "opened")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("/host1/a.log", i + 1, line) for i, (line, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    return parse.assign_event_ids(parse.parse_log_lines(df, ingest_time="2026-11-01T00:00:00"))


def test_parse_log_lines_fields(parsed):
    got = {r.line_no: r for r in parsed.collect()}
    assert len(got) == len(LINES)
    for i, (line, want) in enumerate(LINES):
        r = got[i + 1]
        if want is None:
            assert (r.event_type, r.severity, r.service_name, r.timestamp_text) == (
                "UNPARSED_LOG", "UNKNOWN", "unknown", "2026-11-01T00:00:00")
            assert r.message == line.strip()
        else:
            assert r.event_type == "WINDOWS_LOG"
            assert (r.severity, r.service_name, r.message) == want
            assert r.timestamp_text == line[:19]
        assert r.raw_log == line.strip()


def test_event_ids_distinct_and_prefixed(parsed):
    rows = parsed.collect()
    assert len({r.event_id for r in rows}) == len(rows)
    for r in rows:
        prefix = "winlog_" if r.matched else "unparsed_winlog_"
        assert r.event_id.startswith(prefix) and not (r.matched and r.event_id.startswith("unparsed_"))


def test_event_ids_do_not_depend_on_row_order(spark, parsed):
    shuffled = parsed.select("file_path", "line_no", "line", "matched").repartition(3, "line_no")
    again = parse.assign_event_ids(shuffled)
    assert {(r.line_no, r.event_id) for r in again.collect()} == {(r.line_no, r.event_id) for r in parsed.collect()}


def test_impossible_log_time_types_as_null(parsed):
    typed = parsed.select("line_no", parse_log_time(F.col("timestamp_text")).alias("ts"))
    got = {r.line_no: r.ts for r in typed.collect()}
    assert got[7] is None
    assert got[1] == dt.datetime(2024, 3, 1, 10, 0, 5)


def test_per_minute_counts_of_parsed_lines(spark, parsed):
    events = parsed.where("matched").select(parse_log_time(F.col("timestamp_text")).alias("timestamp"), "event_id")
    counts = [r.event_count for r in agg.events_over_time(events).orderBy("minute").collect()]
    assert counts == [2, 0, 0, 3, 0, 1]


def test_read_log_lines_bytes(spark, tmp_path):
    folder = tmp_path / "logs" / "hostA"
    folder.mkdir(parents=True)
    # Made-up file: byte-order mark, CRLF and lone CR endings, an invalid byte, a blank line.
    (folder / "x.log").write_bytes(b"\xef\xbb\xbfone\r\ntwo\rb\xffc\n\nlast")
    rows = read_log_lines(spark, str(tmp_path / "logs")).orderBy("line_no").collect()
    assert [r.line for r in rows] == ["﻿one", "two", "bc", "", "last"]
    assert {r.file_path for r in rows} == {"/hostA/x.log"}
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5]


# Made-up wire payloads with malformed parts.
PAYLOADS = [
    b'{"timestamp":"2024-03-01 10:00:05","event_id":"a","event_type":"CPU_SPIKE","service_name":"auth-service",'
    b'"severity":"CRITICAL","message":"hot","details":{"cpu_usage":"97.5","memory_usage_mb":"2048",'
    b'"disk_io_rate":"1.25","network_latency_ms":"40","user_id":"007"}}',
    b'{"timestamp":"2024-03-01T10:00:05.123456","event_id":"b","details":{"raw_log":"x"}}',
    b'{"timestamp":"2024-03-01T10:00:05+02:00","event_id":"c","details":{"cpu_usage":12.5,"user_id":9}}',
    b'{"timestamp":"soon","event_id":"d","details":{"cpu_usage":"n/a","memory_usage_mb":"12.7",'
    b'"network_latency_ms":"2147483648"}}',
    b'{"event_id":"e","details":"oops","extra":1}',
    b'{bad',
    b'{}',
    b'',
    None,
    b'{"event_id":"f","timestamp":"2024-03-01 10:00:00","details":{"cpu_usage":"NaN","memory_usage_mb":" -3.9 "}}',
]


@pytest.fixture(scope="module")
def payloads(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "offset long, value binary")
    decoded = codec.decode_events(df, keep=["offset"])
    return {r.offset: r for r in enrich.extract_metrics(enrich.normalize_events(decoded), keep_details=True).collect()}


def test_decode_full_payload(payloads):
    r = payloads[0]
    assert (r.event_id, r.event_type, r.service_name, r.severity, r.message) == (
        "a", "CPU_SPIKE", "auth-service", "CRITICAL", "hot")
    assert (r.cpu_usage, r.memory_usage_mb, r.disk_io_rate, r.network_latency_ms, r.user_id) == (
        97.5, 2048, 1.25, 40, "007")
    assert r.timestamp == dt.datetime(2024, 3, 1, 10, 0, 5)


def test_decode_times_and_numbers(payloads):
    assert payloads[1].timestamp == dt.datetime(2024, 3, 1, 10, 0, 5, 123456)
    assert payloads[2].timestamp == dt.datetime(2024, 3, 1, 8, 0, 5)
    assert (payloads[2].cpu_usage, payloads[2].user_id) == (12.5, "9")
    d = payloads[3]
    assert (d.timestamp, d.cpu_usage, d.memory_usage_mb, d.network_latency_ms) == (None, None, 12, None)
    assert math.isnan(payloads[9].cpu_usage) and payloads[9].memory_usage_mb == -3


def test_decode_malformed(payloads):
    assert payloads[4].event_id == "e" and payloads[4].details is None
    for i in (5, 6, 7, 8):
        r = payloads[i]
        assert (r.timestamp, r.event_id, r.details, r.cpu_usage) == (None, None, None, None)


def test_encode_decode_round_trip(spark):
    # Made-up events with quotes, tabs and non-ASCII text.
    rows = [("2024-03-01 10:00:05", "x1", "WINDOWS_LOG", "Café", "INFO", 'say "hi"\tthere', {"raw_log": "ü \\ ✓"}),
            (None, "x2", None, None, None, None, None)]
    df = spark.createDataFrame(rows, WIRE_SCHEMA)
    back = codec.decode_events(codec.encode_events(df).select("value"), keep=[])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_quarantine_reasons(spark):
    # Made-up payloads, one per reason.
    rows = [(0, None), (1, b""), (2, b"\xff{}"), (3, b"[1]"), (4, b'{"event_id":5,"timestamp":"2024-01-01 00:00:00"}'),
            (5, b'{"event_id":"a","timestamp":"soon"}'), (6, b'{"event_id":"a","timestamp":"2024-01-01 00:00:00",'
                                                         b'"details":"x"}'),
            (7, b'{"event_id":"a","timestamp":"2024-01-01T00:00:00Z","details":null}')]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r.reason for r in codec.quarantine_reasons(df).collect()}
    assert got == {0: "empty", 1: "empty", 2: "not_json", 3: "not_json", 4: "no_event_id", 5: "bad_timestamp",
                   6: "bad_details", 7: None}


def _events(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def _row(ts, eid, sev="ERROR", cat="NORMAL", cpu=None, score=0.1, etype="WINDOWS_LOG", svc="CBS"):
    return (ts, eid, etype, svc, sev, "m", dt.datetime(2026, 10, 20, tzinfo=UTC), cpu, None, None, None, None, score, cat)


def test_default_rule_and_bands(spark):
    t = dt.datetime(2026, 10, 20, tzinfo=UTC)
    df = _events(spark, [_row(t, "1", "CRITICAL", cpu=100.0), _row(t, "2", "error", cpu=float("nan")),
                         _row(t, "3", None, cpu=-5.0), _row(t, "4", "WARNING", cpu=23.4)])
    got = {r.event_id: (r.ai_score, r.ai_category) for r in enrich.score_events(df).collect()}
    assert got == {"1": (0.9, "CRITICAL_ANOMALY"), "2": (0.1, "NORMAL"), "3": (0.1, "NORMAL"), "4": (0.32, "NORMAL")}


def test_classify_nan_and_null_scores_are_normal(spark):
    t = dt.datetime(2026, 10, 20, tzinfo=UTC)
    df = _events(spark, [_row(t, "1", score=float("nan")), _row(t, "2", score=None), _row(t, "3", score=0.7),
                         _row(t, "4", score=0.5), _row(t, "5", score=0.4999)])
    got = {r.event_id: r.ai_category for r in scoring.classify_events(df).collect()}
    assert got == {"1": "NORMAL", "2": "NORMAL", "3": "CRITICAL_ANOMALY", "4": "ANOMALY", "5": "NORMAL"}


def test_filters_are_exact_and_empty_means_all(spark):
    t = dt.datetime(2026, 10, 20, tzinfo=UTC)
    df = _events(spark, [_row(t, "1", "ERROR"), _row(t, "2", "error"), _row(t, "3", None)])
    assert selection.filter_events(df, severities=["ERROR"]).count() == 1
    assert selection.filter_events(df).count() == 3


def test_latest_events_ties_nulls_and_rank(spark):
    t = dt.datetime(2026, 10, 20, 10, 0, 0, tzinfo=UTC)
    df = _events(spark, [_row(t, "a"), _row(t, "b"), _row(None, "z"), _row(t - dt.timedelta(seconds=1), "c")])
    got = [(r.rank, r.event_id) for r in selection.latest_events(df, 3).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "a"), (3, "c")]


def test_minute_buckets_are_left_closed(spark):
    df = _events(spark, [_row(dt.datetime(2026, 10, 20, 10, 0, 59, 999999, tzinfo=UTC), "a"),
                         _row(dt.datetime(2026, 10, 20, 10, 1, 0, tzinfo=UTC), "b")])
    got = [(r.minute.minute, r.event_count) for r in agg.events_over_time(df).orderBy("minute").collect()]
    assert got == [(0, 1), (1, 1)]


def test_empty_input_gives_zero_counters(spark):
    row = agg.health_metrics(spark.createDataFrame([], ENRICHED_SCHEMA)).first()
    assert tuple(row) == (0, 0, 0, 0)


def test_search_is_whole_word_and_case_blind(spark):
    t = dt.datetime(2026, 10, 20, tzinfo=UTC)
    rows = [_row(t, "1"), _row(t, "2"), _row(t, "3")]
    rows = [r[:5] + (m,) + r[6:] for r, m in zip(rows, ["Call FAILED: TimeoutError", "failing timeouterror", None])]
    got = [r.event_id for r in selection.search_events(_events(spark, rows), ["failed", "TimeoutError"]).collect()]
    assert got == ["1"]


def test_tables_folder_is_configured():
    assert os.environ["TEST_DATA_DIR"]


def test_large_files_are_read_in_splits_with_the_same_lines_and_numbers(spark, tmp_path):
    """Made-up files with all line ends, byte-order marks and bytes that are no UTF-8."""
    (tmp_path / "logs" / "deep").mkdir(parents=True)
    body = b"".join(b"line %d \xc3\xa9 \xff" % i + (b"\r\n", b"\n", b"\r", b"\n\n", b"\r\r\n")[i % 5] for i in range(3000))
    files = {"a": b"\xef\xbb\xbf" + body, "deep/b": body + b"last", "c": b"", "d": b"\n", "e": b"\xef\xbb\xbf", "f": b"\xef\xbb\xbfx", "g": b"one\r", "h": b"\r\n\r\n"}
    for name, content in files.items():
        (tmp_path / "logs" / name).write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_log_lines(spark, str(tmp_path / "logs"), whole_file_bytes=3).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = set()
    for name, content in files.items():
        lines = re.split("\r\n|\r|\n", content.decode("utf-8", "ignore"))
        want |= {("/" + name, i + 1, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)}
    assert {tuple(r) for r in split} == want and len(split) == len(want)
    whole = read_log_lines(spark, str(tmp_path / "logs")).collect()
    assert {tuple(r) for r in whole} == want and len(whole) == len(want)


def test_read_hot_tier_query_matching_nothing_keeps_schema(spark, data_root):
    from logtide.plans import dashboard
    tables = os.path.join(data_root, "sf0.001")
    empty = dashboard.read_hot_tier(spark, tables, query="severity = 'NO SUCH SEVERITY'")
    assert empty.count() == 0 and empty.schema == ENRICHED_SCHEMA


def test_trained_classifier_labels_events(spark, data_root):
    from logtide.operators import models
    from logtide.plans.tables import archive_events
    rows = archive_events(spark, os.path.join(data_root, "sf0.001"))
    model, report = models.train_event_classifier(rows)
    labelled = models.label_with_classifier(rows, model)
    assert labelled.count() == rows.count() and labelled.columns == rows.columns
    assert {r.ai_category for r in labelled.select("ai_category").distinct().collect()} <= {
        "NORMAL", "ANOMALY", "CRITICAL_ANOMALY"}
    scores = report.collect()
    assert all(0.0 <= r.accuracy <= 1.0 for r in scores) and sum(r.test_rows for r in scores) > 0


def test_event_ids_number_repeated_lines_one_to_k(spark):
    import hashlib
    # Made-up file: one line repeated 300 times among a few others.
    rows = [("/h/big.log", i + 1, "" if i % 10 else f"line {i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    ids = parse.assign_event_ids(parse.parse_log_lines(df), salt_buckets=8)
    blank = {r.event_id for r in ids.where(F.col("line") == "").collect()}
    want = {"unparsed_winlog_" + hashlib.sha256(f"/h/big.log\x00\x00{k}".encode()).hexdigest()[:32]
            for k in range(1, 2701)}
    assert blank == want
    again = parse.assign_event_ids(parse.parse_log_lines(df.repartition(7)), salt_buckets=8)
    assert {r.event_id for r in again.collect()} == {r.event_id for r in ids.collect()}


def test_minute_grid_with_explicit_bounds(spark):
    t = dt.datetime(2026, 10, 20, 10, 0, tzinfo=UTC)
    df = _events(spark, [_row(t, "a"), _row(t + dt.timedelta(minutes=2, seconds=30), "b"),
                         _row(t + dt.timedelta(minutes=9), "outside")])
    out = agg.events_over_time(df, start=t - dt.timedelta(minutes=2), end=t + dt.timedelta(minutes=4))
    got = [(r.minute.strftime("%H:%M"), r.event_count) for r in out.orderBy("minute").collect()]
    assert got == [("09:58", 0), ("09:59", 0), ("10:00", 1), ("10:01", 0), ("10:02", 1), ("10:03", 0)]


def test_hot_tier_connector_options():
    from logtide.sources.tiers import es_options
    opts = es_options("search-1", "monitoring_data")
    assert (opts["es.nodes"], opts["es.port"], opts["es.resource"], opts["es.mapping.id"]) == (
        "search-1", "9200", "monitoring_data", "event_id")
    assert es_options("search-1:9201", "idx")["es.port"] == "9201"


def test_decode_accepts_exactly_one_json_object(spark):
    # Made-up payloads, malformed on purpose.
    cases = {
        '{"event_id":"a"}': "a", ' {"event_id":"a"}\n': "a", '{"event_id":"a"} trailing': None,
        '{"event_id":"a"}{"event_id":"b"}': None, '{"event_id":"a"},{"event_id":"b"}': None, "{'event_id':'a'}": None,
        '[{"event_id":"a"}]': None, '{"event_id":"a"}]': None, '{"event_id":"a"': None, "null": None}
    rows = spark.createDataFrame([(t, bytearray(t.encode())) for t in cases], "text string, value binary")
    assert {r.text: r.event_id for r in codec.decode_events(rows, keep=["text"]).collect()} == cases


def test_details_given_as_text_is_no_map(spark):
    row = spark.createDataFrame([(bytearray(b'{"event_id":"a","details":"{\\"x\\":1}"}'),)], "value binary")
    decoded = codec.decode_events(row).first()
    assert decoded.event_id == "a" and decoded.details is None


def test_lenient_decoding_keeps_genuine_replacement_characters(spark):
    # Bytes made invalid on purpose.
    values = [b"a\xef\xbf\xbdb\xffc", b"\xe2\x82A\xc3\xa9", b"ok\xef\xbf\xbd", b"\xf0\x9f\x98\x80\xf0\x9f", b"", None]
    rows = spark.createDataFrame([(i, None if v is None else bytearray(v)) for i, v in enumerate(values)], "i int, value binary")
    got = [r.t for r in rows.select("i", text.decode_utf8_lenient(F.col("value")).alias("t")).orderBy("i").collect()]
    assert got == [None if v is None else v.decode("utf-8", "ignore") for v in values]


def test_text_after_the_object_is_quarantined(spark):
    # Made-up payloads, the second malformed on purpose.
    good = '{"event_id":"a","timestamp":"2026-10-01 00:00:00"}'
    rows = spark.createDataFrame([(1, bytearray(good.encode())), (2, bytearray((good + " more").encode()))], "i int, value binary")
    assert {r.i: r.reason for r in codec.quarantine_reasons(rows).collect()} == {1: None, 2: "not_json"}


def test_numbers_keep_their_text(spark):
    # Made-up payload; strings hold text that looks like numbers and like JSON.
    payload = (r'{"event_id":"a 1.0","timestamp":12,"message":"x: 1e3, \"y\": [2.50]","details":{"a":12345678.9,"b":1e3,"c":1.10,'
               r'"d":-0.0E+2,"e":123456789012345678901234567890,"f":{"g":[1.10,2e5,"3.0"]},"h":"1.10","i":true,"i":false}}')
    row = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")
    got = codec.decode_events(row).first()
    assert (got.event_id, got.timestamp, got.message) == ("a 1.0", "12", 'x: 1e3, "y": [2.50]')
    assert got.details == {"a": "12345678.9", "b": "1e3", "c": "1.10", "d": "-0.0E+2", "e": "123456789012345678901234567890",
                           "f": '{"g":[1.10,2e5,"3.0"]}', "h": "1.10", "i": "false"}


def test_malformed_numbers_and_repeated_keys(spark):
    # Made-up payloads, the first four malformed on purpose.
    stamp = '"timestamp":"2026-10-01 00:00:00"'
    cases = {'{"event_id":"a","x":01}': "not_json", '{"event_id":"a","x":1.}': "not_json", '{"event_id":"a",1:2}': "not_json",
             '{"event_id":"a","x":--1}': "not_json", f'{{"event_id":"a","event_id":"b",{stamp},"details":{{"k":1,"k":2}}}}': None}
    rows = spark.createDataFrame([(t, bytearray(t.encode())) for t in cases], "text string, value binary")
    assert {r.text: r.reason for r in codec.quarantine_reasons(rows).collect()} == cases
    assert {r.event_id for r in codec.decode_events(rows).collect()} == {None, "b"}


def test_long_payloads_decode(spark):
    # Made-up payloads: one very long string, one with very many keys.
    many = "{" + ",".join(f'"k{i}":"v"' for i in range(50_000)) + ',"event_id":"many"}'
    long = '{"message":"' + r'a \"1\" 2 ' * 200_000 + '","event_id":"long","details":{"n":7}}'
    rows = spark.createDataFrame([(bytearray(t.encode()),) for t in (many, long)], "value binary")
    assert {r.event_id for r in codec.decode_events(rows).collect()} == {"many", "long"}


def test_silence_of_a_service_with_very_many_events(spark):
    """Made-up times: a hundred a second for a day, then weeks without any while another service goes on."""
    from logtide.operators.insights import silent_services
    busy = spark.range(8_000_000).select(F.timestamp_micros(F.col("id") * 10_000 + 1_790_000_000_000_000).alias("timestamp"), F.lit("busy").alias("service_name"))
    other = spark.range(2).select(F.timestamp_micros(F.col("id") * 4_000_000_000_000 + 1_790_000_000_000_000).alias("timestamp"), F.lit("other").alias("service_name"))
    found = silent_services(busy.unionByName(other)).collect()
    assert [(r.service_name, r.silent_until) for r in found] == [("busy", None)]


def test_topic_monitoring_arguments():
    from logtide.streaming.topic_monitoring import arguments
    given = arguments(["b1:9092", "site_events", "search:9201", "s3a://archive", "/ckpt"])
    assert (given.brokers, given.topic, given.hot, given.cold, given.checkpoints) == ("b1:9092", "site_events", "search:9201", "s3a://archive", "/ckpt")
    assert (given.index, given.from_start) == ("monitoring_data", False)
