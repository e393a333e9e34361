"""Every report on a few orders and logs made up for the test, whose results are worked out by hand."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from martflow.operators.dimensions import AGE_HIGH, AGE_LOW, GENDER_FEMALE, GENDER_MALE
from martflow.plans import logs, sales, warehouse
from martflow.sources import tables


def _order(number, user, province, time, listed, paid):
    return "order_info", {"id": number, "user_id": user, "province_id": province, "create_time": time, "order_status": "1001", "original_total_amount": listed, "final_total_amount": paid}


def _line(number, order, sku, num, name, time):
    return "order_detail", {"id": number, "order_id": order, "sku_id": sku, "order_price": 10, "sku_num": num, "sku_name": name, "create_time": time}


TRADE = [
    ("user_info", {"id": 1, "birthday": "2010-01-01", "gender": "M", "user_level": "2"}),
    ("user_info", {"id": 2, "birthday": "1980-01-01", "gender": "F", "user_level": "3"}),
    _order(100, 1, 1, "2025-11-02 10:00:00", 30, 27),
    _line(1000, 100, 1, 2, "Red Phone", "2025-11-02 10:00:00"),
    _line(1001, 100, 2, 1, "tea", "2025-11-02 10:00:20"),
    _order(101, 2, 77, "2025-11-02 10:00:07", 10, 10),
    _line(1002, 101, 1, 1, "phone", "2025-11-02 10:00:07"),
    _order(102, 1, 1, "2025-11-03 00:00:00", 20, 18),
    _line(1003, 102, 2, 1, "tea", "2025-11-03 00:00:00"),
    _line(1004, 102, 999, 1, "tea", "2025-11-03 00:01:00"),
    _line(1005, 103, 1, 1, "phone", "2025-11-03 00:00:00"),
]
CATALOGUE = [
    ("base_province", {"id": 1, "name": "north"}),
    ("base_trademark", {"tm_id": 9, "tm_name": "brand"}),
    ("base_category3", {"id": 5, "name": "goods"}),
    ("sku_info", {"id": 1, "tm_id": 9, "category3_id": 5}),
    ("sku_info", {"id": 2, "category3_id": 5}),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("feeds"))

    def write(name: str, sent: list[tuple[datetime, str]]) -> None:
        rows = [(0, k, at, payload) for k, (at, payload) in enumerate(sent)]
        spark.createDataFrame(rows, tables.MESSAGE_SCHEMA).write.parquet(tables.table_path(out, name))

    for name, changes in {tables.TRADE_FEED: TRADE, tables.CATALOGUE_FEED: CATALOGUE, tables.CANAL_FEED: []}.items():
        write(name, [(datetime(2025, 11, 1), json.dumps({"table": t, "type": "insert", "ts": 5, "data": d})) for t, d in changes])
    starts = [("a", 2, 30), ("a", 3, 0), ("b", 3, 0)]  # device, day, hours until it arrived
    events = [("a", 3, 0), ("a", 4, 0), ("c", 4, 0)]
    lines = []
    for kind, own in (("start", starts), ("page", events)):
        for mid, day, late in own:
            at = datetime(2025, 11, day, 7, tzinfo=UTC)
            lines.append(((at + timedelta(hours=late)).replace(tzinfo=None), json.dumps({"common": {"mid": mid}, kind: {}, "ts": int(at.timestamp() * 1000)})))
    write(tables.APP_LOGS, lines)
    return out


D = Decimal
REPORTS = [
    (sales.sales_by_province, {(2, "north", 3, 1, D(27)), (2, None, 1, 1, D(10)), (3, "north", 1, 1, D(9))}),
    (sales.sales_by_brand_daily, {(2, 9, "brand", 3, 2, D(28)), (2, None, None, 1, 1, D(9)), (3, None, None, 1, 1, D(9))}),
    (sales.sales_by_category3_daily, {(2, 5, "goods", 4, 2, D(37)), (3, 5, "goods", 1, 1, D(9))}),
    (sales.demographic_sales_daily, {(2, AGE_LOW, GENDER_MALE, 2, 3, D(27)), (2, AGE_HIGH, GENDER_FEMALE, 1, 1, D(10)), (3, AGE_LOW, GENDER_MALE, 1, 1, D(9))}),
    (sales.top_skus_daily, {(2, 1, 1, D(28), 3), (2, 2, 2, D(9), 1), (3, 1, 2, D(9), 1)}),
    (sales.sales_by_gender, {(2, GENDER_MALE, 1, 50.0), (2, GENDER_FEMALE, 1, 50.0)}),
    (sales.sales_by_age_band, {(2, AGE_LOW, 1, 50.0), (2, AGE_HIGH, 1, 50.0)}),
    (sales.new_buyers_daily, {(2, 2, 2, D(37)), (3, 0, 1, D(0))}),
    (sales.approx_distinct_buyers_daily, {(2, 2), (3, 1)}),
    (sales.order_amount_hourly, {(2, "10", D(37)), (3, "00", D(9))}),
    (warehouse.unmatched_order_lines, {(1004, 102, "outside_window", 60), (1005, 103, "no_header", None)}),
    (warehouse.incomplete_orders, {(102, D(20), D(10), 1, D(9), D(18))}),
    (warehouse.missing_dimension_keys, {("province", 77, 1), ("sku", 999, 1)}),
    (logs.approx_dau_hourly, {(2, "07", 1), (3, "07", 2)}),
]


def _values(row) -> tuple:
    return tuple(v.day if k == "dt" else v for k, v in row.asDict().items())


@pytest.mark.parametrize("job, want", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report(spark, folder, job, want):
    assert {_values(r) for r in job(spark, folder).collect()} == want


@pytest.mark.parametrize(
    "job, want",
    [
        (sales.order_amount_daily, {2: D(37), 3: D(9)}),
        (logs.dau_daily_total, {2: 1, 3: 2}),
        (logs.approx_dau_daily, {2: 1, 3: 2}),
        (logs.new_devices_daily, {2: 1, 3: 1}),
    ],
)
def test_report_with_every_day_of_the_month(spark, folder, job, want):
    assert {_values(r) for r in job(spark, folder).collect()} == {(day, want.get(day, 0)) for day in range(1, 31)}


def test_summary(spark, folder):
    rows = {(r.dt.day, r.id): r.value for r in sales.daily_summary(spark, folder).collect()}
    assert len(rows) == 90 and {k: v for k, v in rows.items() if v} == {(2, "dau"): 1, (3, "dau"): 2, (2, "new_mid"): 1, (3, "new_mid"): 1, (2, "order_amount"): 37, (3, "order_amount"): 9}


def test_sliding_windows(spark, folder):
    start = datetime(2025, 11, 2, 10)
    found = {int((r.window_start - start).total_seconds()): (r.orders, r.amount) for r in sales.order_count_sliding_window(spark, folder).collect() if r.window_start.day == 2 and r.window_start.hour < 12}
    assert found == {-15: (1, 27), -10: (2, 37), -5: (2, 37), 0: (2, 37), 5: (1, 10)}


def test_sale_details(spark, folder):
    page = sales.sale_detail_page(spark, folder, "2025-11-02", "phone").orderBy("pos").collect()
    assert [(r.order_detail_id, r.user_level, r.user_gender, r.sku_tm_id) for r in page] == [(1000, "2", GENDER_MALE, 9), (1002, "3", GENDER_FEMALE, 9)]
    assert {r.dt.day: r.total for r in sales.sale_detail_total(spark, folder, "phone").collect() if r.total} == {2: 2}


def test_late_and_heavy_devices(spark, folder):
    assert [(r.dt.day, r.mid, r.delay_hours) for r in logs.late_dau_rows(spark, folder).collect()] == [(2, "a", 30)]
    assert [tuple(r) for r in logs.approx_heavy_devices(spark, folder, 0.5).collect()] == [("a", 4)]
