"""App-log decoding and device activity, checked against a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martflow.operators import logs as L
from martflow.operators import metrics as M
from martflow.plans import logs as plans
from martflow.sources import tables

_INT = re.compile(r"^-?[0-9]+$")


def _model_row(payload: str):
    """(reason, kind, mid, ts) of one payload under the documented rules."""
    try:
        v = json.loads(payload)
    except ValueError:
        return "bad_json", None, None, None
    if not isinstance(v, dict):
        return "bad_json", None, None, None
    common = v.get("common")
    mid = common.get("mid") if isinstance(common, dict) else None
    if not isinstance(mid, str) or mid == "":
        return "no_mid", None, None, None
    raw = v.get("ts")
    if isinstance(raw, bool) or raw is None:
        return "bad_ts", None, None, None
    text = str(raw) if isinstance(raw, int) else raw if isinstance(raw, str) else None
    if text is None or not _INT.match(text) or not (-(2**63) <= int(text) < 2**63):
        return "bad_ts", None, None, None
    kind = "start" if isinstance(v.get("start"), dict) else "event"
    return None, kind, mid, int(text)


def _model_dau_hourly(path: str) -> set[tuple]:
    rows = pq.read_table(path).to_pylist()
    first: dict[tuple, tuple] = {}
    for r in rows:
        reason, kind, mid, ts = _model_row(r["payload"])
        if reason is not None or kind != "start":
            continue
        t = dt.datetime.fromtimestamp(ts / 1000, tz=dt.timezone.utc)
        key = (t.date(), mid)
        cand = (ts, r["msg_partition"], r["msg_offset"], f"{t.hour:02d}")
        if key not in first or cand < first[key]:
            first[key] = cand
    counts: dict[tuple, int] = {}
    for (day, _), cand in first.items():
        counts[(day, cand[3])] = counts.get((day, cand[3]), 0) + 1
    return {(d, h, n) for (d, h), n in counts.items()}


def _messages(spark, rows):
    # made-up broker records for the test
    return spark.createDataFrame(
        [(p, o, dt.datetime(2025, 11, 1, 0, 0, o), text) for p, o, text in rows], tables.MESSAGE_SCHEMA
    )


def test_decoding_rules_on_built_lines(spark):
    lines = [
        (0, 1, '{"common":{"mid":"m1","uid":"7"},"start":{},"ts":1762000000000}'),
        (0, 2, '{"common":{"mid":"m1"},"page":{},"ts":"1762000000001"}'),
        (0, 3, '{"common":{"mid":""},"start":{},"ts":1}'),
        (0, 4, '{"common":{"mid":"m2"},"start":{},"ts":7.5}'),
        (0, 5, '{"common":{"mid":"m2"},"start":{},"ts":true}'),
        (0, 6, "not json"),
        (0, 7, "[1, 2]"),
        (0, 8, '{"common":{"mid":5},"ts":1}'),
        (0, 9, '{"common":{"mid":"m3"},"start":null,"ts":1762000000002}'),
    ]
    got = {
        r["msg_offset"]: (r["reason"], r["kind"] if r["reason"] is None else None, r["mid"], r["ts"])
        for r in L.decode_logs(_messages(spark, lines)).collect()
    }
    for _, offset, payload in lines:
        reason, kind, mid, ts = _model_row(payload)
        assert got[offset][0] == reason, offset
        if reason is None:
            assert got[offset][1:] == (kind, mid, ts), offset


def test_copies_count_once(spark):
    text = '{"common":{"mid":"m1"},"start":{},"ts":1762000000000}'
    msgs = _messages(spark, [(0, 1, text), (0, 1, text), (1, 1, text)])
    archive = L.archive_rows(L.decode_logs(L.distinct_messages(msgs)))
    assert archive.count() == 2
    devices = L.daily_devices(L.decode_logs(msgs)).collect()
    assert len(devices) == 1 and devices[0]["ts"] == 1762000000000


def test_first_start_of_the_day_wins(spark):
    msgs = _messages(
        spark,
        [
            (0, 1, '{"common":{"mid":"m1","ch":"late"},"start":{},"ts":1762009999000}'),
            (0, 2, '{"common":{"mid":"m1","ch":"early"},"start":{},"ts":1762001000000}'),
            (0, 3, '{"common":{"mid":"m1","ch":"event"},"page":{},"ts":1762000000000}'),
        ],
    )
    row = L.daily_devices(L.decode_logs(msgs)).collect()[0]
    assert row["ch"] == "early" and row["hr"] == "12"


def test_dau_hourly_matches_model_on_odd_rows(spark, odd_dir):
    got = {(r["dt"], r["hr"], r["dau"]) for r in plans.dau_hourly(spark, odd_dir).collect()}
    assert got == _model_dau_hourly(tables.table_path(odd_dir, tables.APP_LOGS))


def test_dau_daily_total_covers_span_and_sums_hours(spark, sf001):
    span = ("2025-11-01", "2025-11-30")
    daily = plans.dau_daily_total(spark, sf001, span)
    days = [r["dt"] for r in daily.orderBy("dt").collect()]
    assert days[0] <= dt.date(2025, 11, 1) and days[-1] >= dt.date(2025, 11, 30)
    assert len(days) == len(set(days))
    devices = plans.daily_active_devices(spark, sf001)
    by_day = {r["dt"]: r["n"] for r in devices.groupBy("dt").agg(F.count("*").alias("n")).collect()}
    for r in daily.collect():
        assert r["dau"] == by_day.get(r["dt"], 0)


def test_hour_vs_yesterday_has_all_hours(spark, sf001):
    out = plans.dau_hour_vs_yesterday(spark, sf001)
    per_day = out.groupBy("dt").agg(F.countDistinct("hr").alias("h")).collect()
    assert per_day and all(r["h"] == 24 for r in per_day)
    hourly = {(r["dt"], r["hr"]): r["dau"] for r in plans.dau_hourly(spark, sf001).collect()}
    for r in out.collect():
        assert r["today"] == hourly.get((r["dt"], r["hr"]), 0)
        assert r["yesterday"] == hourly.get((r["dt"] - dt.timedelta(days=1), r["hr"]), 0)


def test_retention_counts_next_day(spark, sf001):
    devices = {(r["dt"], r["mid"]) for r in plans.daily_active_devices(spark, sf001).collect()}
    for r in plans.device_next_day_retention(spark, sf001).collect():
        active = {m for d, m in devices if d == r["dt"]}
        nxt = {m for d, m in devices if d == r["dt"] + dt.timedelta(days=1)}
        assert r["active"] == len(active)
        assert r["retained"] == len(active & nxt)


def test_count_by_uses_whole_table(spark, odd_dir):
    devices = plans.daily_active_devices(spark, odd_dir)
    by_channel = M.count_by(devices, ["dt", "ch"], "dau")
    assert by_channel.agg(F.sum("dau")).first()[0] == devices.count()
