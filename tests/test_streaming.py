"""Streaming jobs whose input comes in several micro-batches, on messages made up for the test."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import cdc
from martflow.sources import tables
from martflow.streaming import orders as live
from martflow.streaming import routing
from martflow.streaming.outputs import Batch

NOON = datetime(2025, 11, 3, 12)


class Feed:
    """A landing folder; every call lands one micro-batch of changes, a minute after the last one."""

    def __init__(self, spark, folder) -> None:
        self.spark, self.folder, self.offset, self.minute = spark, str(folder), 0, 0

    def send(self, *changes: tuple[str, dict], partition: int = 0) -> None:
        sent = []
        for table, data in changes:
            payload = json.dumps({"database": "shop", "table": table, "type": "insert", "ts": 100 + self.minute, "data": data})
            sent.append((partition, self.offset, NOON + timedelta(minutes=self.minute, microseconds=self.offset), payload))
            self.offset += 1
        self.minute += 1
        self.spark.createDataFrame(sent, tables.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def changes(self):
        messages = tables.stream_messages(self.spark, self.folder, max_files_per_trigger=1)
        return live.routed_changes([cdc.decode_envelopes(messages, tables.TRADE_FEED)], [])


def _order(number: int, time: str = "2025-11-03 12:00:00", user: int = 1, status: str = "1001", **more) -> tuple[str, dict]:
    return "order_info", {"id": number, "user_id": user, "create_time": time, "order_status": status, "original_total_amount": 10, "final_total_amount": 9, "province_id": 1} | more


def _line(number: int, order: int, price: str, time: str = "2025-11-03 12:00:05", sku: int = 1) -> tuple[str, dict]:
    return "order_detail", {"id": number, "order_id": order, "sku_id": sku, "order_price": price, "sku_num": 1, "sku_name": "tea", "create_time": time}


@pytest.fixture()
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "in")


def _joined(feed: Feed, tmp_path) -> live.Outputs:
    return live.join_orders(feed.changes(), live.Dimensions(feed.spark, str(tmp_path / "dimensions")), str(tmp_path / "wide"), str(tmp_path / "checkpoint"), "2025-12-01")


def test_late_orders_and_lines_join_once(spark, tmp_path, feed):
    feed.send(_order(1), _line(11, 1, "3.33"))
    feed.send(_order(2, "2025-11-20 10:00:00", user=2), _line(21, 2, "10.00", "2025-11-20 10:00:21"))  # too far from its order
    feed.send(_line(31, 3, "4.00", "2025-11-02 23:59:50"), _line(12, 1, "3.33"))
    assert {r.order_detail_id for r in live.wide_rows(_joined(feed, tmp_path)).collect()} == {11, 12}
    feed.send(_order(3, "2025-11-03 00:00:05"), _line(13, 1, "3.34"))  # weeks after its line by event time, and over midnight
    feed.send(_order(1, status="1002"), _order(3, "2025-11-03 00:00:05"), _line(11, 1, "3.33"), _line(32, 3, "6.00", "2025-11-03 00:00:25"))
    kept = _joined(feed, tmp_path)
    rows = {r.order_detail_id: r for r in live.wide_rows(kept).collect()}
    assert sorted(rows) == [11, 12, 13, 31, 32] and live.wide_rows(kept).count() == 5
    assert {r.order_status for r in rows.values()} == {"1001"}
    assert {k: r.if_first_order for k, r in rows.items()} == {11: "0", 12: "0", 13: "0", 31: "1", 32: "1"}
    assert [rows[k].final_detail_amount for k in (11, 12, 13, 31, 32)] == [Decimal(x) for x in ("3.00", "3.00", "3.00", "3.60", "5.40")]
    assert {(r.dt.day, r.hr): r.order_amount for r in kept.read("hours").collect()} == {(3, "12"): 9, (3, "00"): 9}


def test_the_first_change_to_arrive_counts(spark, tmp_path, feed):
    feed.send(_order(1, status="first"), partition=3)
    feed.send(_order(1, status="second"), _line(11, 1, "10.00"), partition=0)
    assert [r.order_status for r in live.wide_rows(_joined(feed, tmp_path)).collect()] == ["first"]


def _fanned(feed: Feed, tmp_path) -> live.Outputs:
    dimensions = live.keep_dimensions(feed.changes(), str(tmp_path / "dimensions"), str(tmp_path / "checkpoint" / "dimensions"))
    return live.fan_out_headers(feed.changes(), dimensions, str(tmp_path / "headers"), str(tmp_path / "checkpoint" / "headers"), "2025-12-01")


def _headers(kept: live.Outputs) -> dict:
    buyers = {r.id for r in kept.read("buyers").collect()}
    return {r.id: (r.create_date.day, r.order_status, json.loads(r.doc).get("province_name"), r.id in buyers) for r in kept.read("documents").collect()}


@pytest.mark.parametrize("stopped_at", ["documents", "buyers", "rejects"])
def test_header_outputs_stay_in_step_after_a_stop(spark, tmp_path, feed, monkeypatch, stopped_at):
    feed.send(("base_province", {"id": 1, "name": "here"}), _order(5, "2025-11-04 00:00:00"), _order(6, user=2), ("order_info", {"id": 7}))
    before = _headers(_fanned(feed, tmp_path))
    assert before == {5: (4, "1001", "here", True), 6: (3, "1001", "here", True)}
    feed.send(("base_province", {"id": 1, "name": "there"}), _order(4), _order(6, "2025-11-02 10:00:00", user=2, status="1002"))
    real = Batch.add

    def stopping(self, name, rows):
        if name == stopped_at:
            raise RuntimeError("stopped before this write")
        return real(self, name, rows)

    with monkeypatch.context() as patch:
        patch.setattr(Batch, "add", stopping)
        with pytest.raises(Exception, match="stopped before this write"):
            _fanned(feed, tmp_path)
    kept = live.header_outputs(spark, str(tmp_path / "headers"))
    assert _headers(kept) == before and kept.read("published").count() == 2
    for _ in range(2):  # a further run finds nothing new
        kept = _fanned(feed, tmp_path)
        # The moved order left its old day, and an older order took over its buyer.
        assert _headers(kept) == {4: (3, "1001", "there", True), 5: (4, "1001", "here", False), 6: (2, "1002", "there", True)}
        assert sorted((r.id, r.order_status) for r in kept.read("published").collect()) == [(4, "1001"), (5, "1001"), (6, "1001"), (6, "1002")]
        assert [json.loads(r.data_json) for r in kept.read("rejects").collect()] == [{"id": 7}]


def test_dimensions_keep_the_latest_change(spark, tmp_path, feed):
    feed.send(("base_trademark", {"tm_id": 9, "tm_name": "old"}), ("sku_info", {"id": 1, "tm_id": 9, "price": 2}), ("user_info", {"id": 3, "birthday": "2000-01-01", "gender": "M"}))
    feed.send(("base_trademark", {"tm_id": 9, "tm_name": "new"}), ("user_info", {"id": 3, "birthday": "0000-00-00"}), ("user_info", {"id": 4, "birthday": "2010-01-01"}))
    kept = live.keep_dimensions(feed.changes(), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [(r.id, r.tm_name) for r in kept.sku().collect()] == [(1, "old")]
    assert [(r.id, r.name) for r in kept.parent("base_trademark").collect()] == [(9, "new")]
    assert sorted((r.id, r.gender_name) for r in kept.user("2025-12-01").collect()) == [(3, "男"), (4, "女")]


def test_lines_are_published_once_as_they_arrived(spark, tmp_path, feed):
    feed.send(_line(1, 1, "1.00"), ("sku_info", {"id": 1, "tm_id": 9}), _line(2, 1, "1.00"), ("base_trademark", {"tm_id": 9, "tm_name": "late"}))
    feed.send(_line(2, 1, "5.00", "2025-11-09 12:00:00"), _line(3, 1, "1.00"), _line(4, 1, "-1.00"), ("sku_info", {"id": 1, "tm_id": 9}), _line(5, 1, "1.00"))
    lines = live.publish_lines(feed.changes(), str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert sorted((r.id, r.order_price, r.tm_id, r.tm_name) for r in lines if r.id > 1) == [(2, 1, 9, None), (3, 1, 9, "late"), (5, 1, 9, "late")]
    assert [r.tm_id for r in lines if r.id == 1] == [None] and len(lines) == 4


def _logs(spark, folder: str, rows: list[tuple[int, int, str]]) -> None:
    """rows: (offset, day of arrival, payload)"""
    sent = [(0, offset, datetime(2025, 11, day, 8), payload) for offset, day, payload in rows]
    spark.createDataFrame(sent, tables.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _start(mid: str, day: int, hour: int = 6) -> str:
    return json.dumps({"common": {"mid": mid}, "start": {}, "ts": int((datetime(2025, 11, day, hour) - datetime(1970, 1, 1)).total_seconds() * 1000)})


def test_routed_changes_lie_in_a_folder_per_table(spark, tmp_path, feed):
    feed.send(_order(1), _line(1, 1, "1.00"))
    first = spark.read.parquet(feed.folder).coalesce(1)
    first.withColumn("payload", F.when(F.col("msg_offset") == 0, F.col("payload")).otherwise("{broken")).withColumn("msg_offset", F.col("msg_offset") * 5).write.mode("append").parquet(feed.folder)
    messages = tables.stream_messages(spark, feed.folder, max_files_per_trigger=1)
    kept = routing.route_changes(messages, tables.TRADE_FEED, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.topic, r.msg_offset) for r in kept.read("topics").collect()) == [("ods_order_detail", 1), ("ods_order_info", 0)]
    assert [(r.msg_offset, r.payload) for r in kept.read("rejects").collect()] == [(5, "{broken")]
    assert (tmp_path / "out" / "topics" / "run=0-0" / "topic=ods_order_info").is_dir()


def test_payment_split_over_micro_batches_keeps_late_rows(spark, tmp_path):
    # (line, order, price, minutes after noon), one micro-batch each; order 1 comes in late
    lines = [(1, 1, "3.33", 0), (2, 2, "5.00", 9), (3, 1, "3.33", -3), (4, 1, "3.34", 30), (3, 1, "3.33", -3)]
    schema = spark.createDataFrame([], live.JOINED_SCHEMA).schema
    for line, order, price, minute in lines:
        total = Decimal("10.00") if order == 1 else Decimal("5.00")
        known = {
            "order_detail_id": line, "order_id": order, "create_time": NOON + timedelta(minutes=minute), "sku_price": Decimal(price),
            "sku_num": 1, "original_total_amount": total, "final_total_amount": total - 1,
        }
        row = tuple(known.get(f.name) for f in schema)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    out = live.allocate_payments(rows, str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert sorted(r.order_detail_id for r in out) == [1, 2, 3, 4]
    assert sum(r.final_detail_amount for r in out if r.order_id == 1) == Decimal("9.00")
    assert [r.final_detail_amount for r in out if r.order_id == 2] == [Decimal("4.00")]


def test_payment_split_forgets_sums_of_quiet_orders(spark, tmp_path, monkeypatch):
    # made-up order of 10.00, of which 9.00 are paid: two lines, one micro-batch each
    schema = spark.createDataFrame([], live.JOINED_SCHEMA).schema
    for line in (1, 2):
        known = {
            "order_detail_id": line, "order_id": 1, "create_time": NOON, "sku_price": Decimal("5.00"),
            "sku_num": 1, "original_total_amount": Decimal("10.00"), "final_total_amount": Decimal("8.99"),
        }
        spark.createDataFrame([tuple(known.get(f.name) for f in schema)], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def shares(name: str) -> list:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
        return sorted(r.final_detail_amount for r in live.allocate_payments(rows, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).collect())

    assert shares("remembered") == [Decimal("4.49"), Decimal("4.50")]
    monkeypatch.setattr(live, "REMEMBERED_SECONDS", 0)
    assert shares("forgotten") == [Decimal("4.50"), Decimal("4.50")]
