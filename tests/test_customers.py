"""Jobs about customers and the sales funnel against plain-Python models of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import plain
import pytest

from martflow.operators import customers as C
from martflow.operators import products as P
from martflow.operators.logs import decode_logs
from martflow.plans import customers, products, sales, warehouse
from martflow.sources import tables

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _logs(folder: str):
    """(position, parsed log, text, device, account or None, time) of each valid log."""
    for position, m, text in plain.messages(folder, tables.APP_LOGS):
        common = (m.get("common") or {}) if m else {}
        if isinstance(common.get("mid"), str) and common["mid"] and (ts := plain.whole(m.get("ts"))) is not None:
            yield position, m, text, common["mid"], common.get("uid"), ts


def _decoded(spark, logs: list[dict]):
    return decode_logs(spark.createDataFrame([(0, k, EPOCH, json.dumps(log)) for k, log in enumerate(logs)], tables.MESSAGE_SCHEMA))


def _same(found, want: set) -> bool:
    rows = found.collect()
    return len(rows) == len(want) and {tuple(r) for r in rows} == want


def _persons(pairs: set) -> set:
    groups = {("d", mid): {("d", mid)} for mid, _ in pairs}
    for mid, uid in pairs:
        if uid:
            merged = groups[("d", mid)] | groups.get(("u", uid), {("u", uid)})
            groups |= dict.fromkeys(merged, merged)
    want = set()
    for (kind, mid), group in groups.items():
        if kind == "d":
            own = [name for k, name in group if k == "d"]
            want.add((mid, min(own), len(own), len(group) - len(own)))
    return want


def test_person_devices(spark, folder):
    assert _same(customers.person_devices(spark, folder), _persons({(mid, uid) for _, _, _, mid, uid, _ in _logs(folder)}))


def test_long_chains_and_equal_names(spark):
    # made-up devices: a chain of 40, an account named like a device, an empty account and characters beyond the basic plane
    pairs = {(f"m{k}", f"a{k + step}") for k in range(40) for step in (0, 1)} | {("x", "y"), ("y", None), ("z", ""), ("w", ""), ("\U0001f600", "e"), ("～", "e")}
    found = C.person_devices(_decoded(spark, [{"common": {"mid": mid, "uid": uid}, "ts": 1} for mid, uid in pairs]))
    assert _same(found, _persons(pairs))


def test_order_attribution(spark, folder):
    seen = defaultdict(list)
    for (partition, offset), m, _, mid, uid, ts in _logs(folder):
        seen[uid].append((ts, -partition, -offset, mid, m["common"].get("ch")))
    want = set()
    for order in warehouse.order_header_facts(spark, folder).collect():
        limit = (order.create_time - EPOCH) // timedelta(milliseconds=1)
        last = max((log for log in seen[str(order.user_id)] if log[0] <= limit), default=(None,) * 5)
        want.add((order.id, order.user_id, order.create_time, order.final_total_amount, last[3], last[4], last[0]))
    assert any(r[-1] for r in want)
    assert _same(customers.order_attribution(spark, folder), want)


def test_last_log_before_an_order(spark):
    logs = [(1000, "a"), (5000, "b"), (5000, "c"), (5001, "d"), (90000, "e"), (-20, "f")]  # made-up times and devices
    decoded = _decoded(spark, [{"common": {"mid": mid, "uid": "7"}, "ts": ts} for ts, mid in logs] + [{"common": {"mid": "other", "uid": "07"}, "ts": 4999}])
    times = [-1, 0, 1, 5, 6, 89, 90, 500]
    orders = spark.createDataFrame([(s, 7, EPOCH + timedelta(seconds=s), Decimal(1)) for s in times] + [(-9, 8, EPOCH, None)], "id long, user_id long, create_time timestamp, final_total_amount decimal(16,2)")
    for slot in (10, 2000, 10**6):
        found = {r.id: r.mid for r in C.attribute_orders(orders, decoded, slot).collect()}
        assert found == {-9: None, -1: None, 0: "f", 1: "a", 5: "b", 6: "d", 89: "d", 90: "e", 500: "e"}


def test_user_profile(spark, folder):
    users = {r.id: r for r in warehouse.user_dimension(spark, folder).collect()}
    orders, owner, units, days = defaultdict(list), {}, defaultdict(Counter), defaultdict(set)
    for r in warehouse.order_header_facts(spark, folder).collect():
        orders[r.user_id].append(r)
        owner[r.id] = r.user_id
    for r in warehouse.order_line_facts(spark, folder).collect():
        if r.order_id in owner and r.category3_id is not None:
            units[owner[r.order_id]][r.category3_id] += r.sku_num or 0
    for _, _, _, _, uid, ts in _logs(folder):
        days[uid].add((EPOCH + timedelta(milliseconds=ts)).date())
    want = set()
    for user in users.keys() | orders.keys():
        known, own, active = users.get(user), orders.get(user, []), days.get(str(user), set())
        dates = [r.create_date for r in own]
        top = min(units[user].items(), key=lambda x: (-x[1], x[0]))[0] if units[user] else None
        want.add((
            user, known and known.user_level, known and known.age_group, known and known.gender_name, len(own), sum(r.final_total_amount or 0 for r in own),
            min(dates, default=None), max(dates, default=None), top, len(active), max(active, default=None),
        ))
    assert _same(customers.user_profile(spark, folder), want)


def test_buyer_cohorts(spark, folder):
    orders, start = warehouse.order_header_facts(spark, folder).collect(), {}
    for r in orders:
        if r.if_first_order == "1":
            start[r.user_id] = r.create_date - timedelta(days=r.create_date.weekday())
    cells = defaultdict(list)
    for r in orders:
        cells[start[r.user_id], (r.create_date - start[r.user_id]).days // 7].append(r)
    buyers, want = Counter(start.values()), set()
    for (week, later), own in cells.items():
        active = len({r.user_id for r in own})
        want.add((week, later, buyers[week], active, len(own), sum(r.final_total_amount or 0 for r in own), active / buyers[week]))
    assert _same(customers.buyer_cohorts(spark, folder), want)


def test_sku_funnel(spark, folder):
    cells, seen = defaultdict(lambda: [0, 0, set(), 0, Decimal(0)]), set()
    for _, m, text, _, _, ts in _logs(folder):
        if text in seen or isinstance(m.get("start"), dict):
            continue
        seen.add(text)
        day = (EPOCH + timedelta(milliseconds=ts)).date()
        page = m["page"] if isinstance(m.get("page"), dict) else {}
        shown = m["displays"] if isinstance(m.get("displays"), list) else []
        for at, entries in enumerate((shown, [page] if page.get("page_id") == "good_detail" else [])):
            for x in entries:
                if isinstance(x, dict) and x.get("item_type") == "sku_id" and (sku := plain.whole(x.get("item"))) is not None:
                    cells[day, sku][at] += 1
    for r in warehouse.order_wide_facts(spark, folder).collect():
        cell = cells[r.dt, r.sku_id]
        cell[2].add(r.order_id)
        cell[3] += r.sku_num or 0
        cell[4] += r.final_detail_amount or 0
    found = products.sku_funnel_daily(spark, folder)
    assert _same(found, {(day, sku, a, b, len(c), d, e) for (day, sku), (a, b, c, d, e) in cells.items()})
    paid = Counter()
    for r in found.collect():
        paid[r.dt] += r.paid
    assert all(r.order_amount == paid[r.dt] for r in sales.order_amount_daily(spark, folder).collect())


def test_odd_views(spark):
    def log(displays, **page) -> dict:  # made-up logs
        return {"common": {"mid": "m"}, "ts": 0, "displays": displays, "page": {"page_id": "good_detail", "item_type": "sku_id", **page}}

    def item(x, kind="sku_id") -> dict:
        return {"item": x, "item_type": kind}

    logs = [
        log([item("5"), item(5), item("5x"), item(5.5), item(True), item(6, "ad"), None, 7, "text"], item="8"), log({"item": 5}, item=None), log(None, item=[8]), log([], item=8), log([], item=8),
        {**log([item(5)], item=8), "start": {}},
    ]
    wide = spark.createDataFrame([], "dt date, sku_id long, order_id long, sku_num long, final_detail_amount decimal(16,2)")
    day = datetime.fromtimestamp(0, UTC).date()
    assert _same(P.daily_funnel(_decoded(spark, logs), wide), {(day, 5, 2, 0, 0, 0, 0), (day, 8, 0, 2, 0, 0, 0)})
