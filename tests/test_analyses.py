"""Sessions, order lifecycles, baskets and price histories against plain-Python models of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import plain
import pytest

from martflow.operators import products as P
from martflow.operators import sessions
from martflow.operators.cdc import decode_envelopes
from martflow.operators.logs import decode_logs
from martflow.plans import logs, products, warehouse
from martflow.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_sessions(spark, folder):
    lines = defaultdict(set)
    for _, m, text in plain.messages(folder, tables.APP_LOGS):
        mid = (m.get("common") or {}).get("mid") if m else None
        if isinstance(mid, str) and mid and (ts := plain.whole(m.get("ts"))) is not None:
            page = m["page"].get("page_id") if isinstance(m.get("page"), dict) and not isinstance(m.get("start"), dict) else None
            lines[mid].add((ts, text, isinstance(m.get("start"), dict), page if isinstance(page, str) else None))
    want = set()
    for mid, own in lines.items():
        runs, last = [], None
        for line in sorted(own):
            if last is None or line[0] - last > 30 * 60 * 1000:
                runs.append([])
            runs[-1].append(line)
            last = line[0]
        for run in runs:
            pages = [(ts, p) for ts, _, _, p in run if p is not None]
            entry, leave = (min(pages)[1], min((-ts, p) for ts, p in pages)[1]) if pages else (None, None)
            want.add((mid, run[0][0], run[-1][0], sum(s for _, _, s, _ in run), len(pages), len({p for _, p in pages}), entry, leave))
    found = logs.app_sessions(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_session_bounds(spark):
    def log(minute: float, page: str | None = None, mid: str = "m") -> str:  # made-up logs
        return json.dumps({"common": {"mid": mid}, "ts": round(minute * 60_000), **({"page": {"page_id": page}} if page else {"start": {}})})

    texts = [log(29.99), log(59.99, "b"), log(59.99, "a"), log(89.99, "c"), log(120, "d"), log(120, "d"), log(5, mid="n"), log(-1, "x", "n")]
    rows = [(0, k, datetime(2025, 11, 1), text) for k, text in enumerate(texts)]
    found = sessions.app_sessions(decode_logs(spark.createDataFrame(rows, tables.MESSAGE_SCHEMA))).collect()
    assert {(r.mid, r.start_ts / 60_000, r.end_ts / 60_000, r.starts, r.page_views, r.entry_page, r.exit_page) for r in found} == {
        ("m", 29.99, 89.99, 1, 3, "a", "c"), ("m", 120, 120, 0, 1, "d", "d"), ("n", -1, 5, 1, 1, "x", "x"),
    }


def test_order_lifecycle(spark, folder):
    orders = defaultdict(list)
    for position, row in plain.changes(folder, "order_info", {"INSERT", "UPDATE"}):
        if None not in (plain.whole(row.get("id")), plain.whole(row.get("user_id")), row.get("create_time")):
            orders[plain.whole(row["id"])].append((position, row))
    want = set()
    for number, changes in orders.items():
        last = max(changes, key=lambda c: c[0])[1]
        paid, cancelled, done = (min((plain.time(r["operate_time"]) for _, r in changes if str(r["order_status"]) == s and r.get("operate_time")), default=None) for s in ("1002", "1003", "1004"))
        created, expires = plain.time(last["create_time"]), plain.time(last.get("expire_time"))
        overdue = str(last["order_status"]) == "1001" and expires is not None and expires < datetime(2025, 12, 1)
        want.add((number, plain.whole(last["user_id"]), created, str(last["order_status"]), paid, cancelled, done, paid and int((paid - created).total_seconds()), overdue))
    found = warehouse.order_lifecycle(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r[4] for r in want) and any(r[-1] for r in want)


def _together(baskets: list[set[int]]) -> set:
    pairs, orders = defaultdict(Counter), Counter()
    for basket in baskets:
        orders.update(basket)
        for a in basket:
            pairs[a].update(basket - {a})
    return {(a, pos, b, n, n / orders[a]) for a, c in pairs.items() for pos, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}


def test_bought_together(spark, folder):
    baskets = defaultdict(set)
    for _, order, sku, *_ in plain.lines(folder).values():
        baskets[order].add(sku)
    found = products.sku_bought_together(spark, folder).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _together(list(baskets.values()))


def test_pairs_of_a_huge_order(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 7)
    baskets = [set(range(100)), set(range(0, 100, 3)), set(range(0, 100, 3)), {1, 2}, {5}, {200}]
    lines = spark.createDataFrame([(k, sku) for k, b in enumerate(baskets) for sku in [*b, *b]], "order_id long, sku_id long")
    assert {tuple(r) for r in P.bought_together(lines).collect()} == _together(baskets)


def test_price_history(spark, folder):
    prices, current = defaultdict(list), {}
    for _, m, _ in plain.messages(folder, tables.CATALOGUE_FEED):
        if not m or m.get("table") != "sku_info" or not isinstance(m.get("data"), dict) or not m["data"] or plain.whole(m.get("ts")) is None:
            continue
        sku, at = plain.whole(m["data"].get("id")), datetime.fromtimestamp(plain.whole(m["ts"]), UTC).replace(tzinfo=None)
        if sku is None:
            continue
        price = plain.money(m["data"].get("price"))
        if sku in current and (m.get("type") == "delete" or current[sku] != price):
            prices[sku][-1][2] = at
            del current[sku]
        if m.get("type") != "delete" and sku not in current:
            prices[sku].append([price, at, None])
            current[sku] = price
    sold = defaultdict(list)
    for _, _, sku, num, at in plain.lines(folder).values():
        sold[sku].append((at, num or 0))
    want = {
        (sku, k, price, start, end, sum(n for at, n in sold[sku] if start <= at and (end is None or at < end)))
        for sku, own in prices.items() for k, (price, start, end) in enumerate(own, 1)
    }
    found = products.sku_price_history(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert sum(r[5] for r in want) > 0


def test_prices_end_and_come_back(spark):
    def change(kind: str, price, second: int) -> str:  # made-up catalogue changes
        return json.dumps({"table": "sku_info", "type": kind, "ts": second, "data": {"id": "7", "price": price}})

    steps = [("insert", 1), ("update", 1), ("update", 2), ("update", 2), ("delete", 2), ("delete", 2), ("insert", 2), ("update", None), ("update", None)]
    start = datetime(1970, 1, 1)
    rows = [(0, k, start, change(kind, price, k)) for k, (kind, price) in enumerate(steps)]
    lines = spark.createDataFrame([(7, 1, start + timedelta(seconds=s)) for s in range(12)], "sku_id long, sku_num long, create_time timestamp")
    found = P.price_history(decode_envelopes(spark.createDataFrame(rows, tables.MESSAGE_SCHEMA), "catalogue"), lines).orderBy("version").collect()
    assert [(r.price, r.valid_from.second, r.valid_to and r.valid_to.second, r.units) for r in found] == [(1, 0, 2, 2), (2, 2, 4, 2), (2, 6, 7, 1), (None, 7, None, 5)]


def test_demand_forecast(spark, sf01):
    found = products.sku_demand_forecast(spark, sf01).collect()
    start, lines = datetime(2025, 11, 24), plain.lines(sf01).values()
    weeks = {k: Counter() for k in (-1, 0)}
    for _, _, sku, num, at in lines:
        if (week := (at - start).days // 7) in weeks:
            weeks[week][sku] += num or 0
    assert {r.sku_id: r.actual_units for r in found} == {sku: weeks[0][sku] for _, _, sku, _, at in lines if at < start}
    error = sum(abs(r.forecast_units - r.actual_units) for r in found)
    assert all(r.forecast_units >= 0 for r in found)
    assert error <= 0.95 * sum(abs(weeks[-1][r.sku_id] - r.actual_units) for r in found)


def test_forecast_rests_on_what_was_known(spark):
    start = datetime(2025, 11, 24)
    sold = [(1, 8, -20), (1, 8, -10), (1, 9, -3), (2, 1, -20), (2, None, -5), (3, 2, -1), (4, 7, 1)]  # made-up sales: SKU, units, day
    lines = spark.createDataFrame([(sku, num, start + timedelta(days=d)) for sku, num, d in sold], "sku_id long, sku_num long, create_time timestamp")

    def forecast(known) -> dict:
        return {r.sku_id: (round(r.forecast_units, 6), r.actual_units) for r in P.demand_forecast(known, lines, "2025-11-24").collect()}

    mean, variance = 28 / 3, ((25 - 28 / 3) ** 2 + (1 - 28 / 3) ** 2 + (2 - 28 / 3) ** 2) / 2
    own = 1 - mean / variance
    assert forecast(lines) == {sku: (round((mean + own * (n - mean)) * 7 / 20, 6), 0) for sku, n in ((1, 25), (2, 1), (3, 2))}
    assert forecast(lines.where("sku_id = 3")) == {1: (14, 0), 2: (14, 0), 3: (14, 0)}
    assert forecast(lines.where("false")) == {1: (0, 0), 2: (0, 0), 3: (0, 0)}
