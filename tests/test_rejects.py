"""Rejected changes keep their feed, position, reason and raw message; messages are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from martflow.plans import warehouse
from martflow.sources import tables


def test_rejects_keep_the_evidence(spark, tmp_path):
    order = {"id": 1, "user_id": 2, "create_time": "2025-11-01 00:00:00"}
    user = {"id": 7, "birthday": "1990-01-01", "gender": "F"}
    line = {"id": 1, "order_id": 1, "sku_id": 1, "order_price": 1.5, "sku_num": 2, "create_time": "2025-11-01 00:00:00"}
    sent = [
        ("order_info", order), ("order_info", {**order, "id": "1\n"}), ("order_info", {**order, "user_id": None}),
        ("order_info", {**order, "create_time": "2025-13-01 00:00:00"}), ("user_info", user), ("user_info", {**user, "birthday": "0000-00-00"}),
        ("order_detail", line), ("order_detail", {**line, "order_price": -1}),
    ]
    maxwell = [json.dumps({"database": "shop", "table": t, "type": "insert", "ts": 1, "data": d}) for t, d in sent]
    canal = [json.dumps({"database": "shop_b", "table": "order_info", "type": "INSERT", "ts": 1, "data": [{k: str(v) for k, v in order.items()}, {"id": "x"}]})]
    for name, payloads in ((tables.TRADE_FEED, maxwell), (tables.CANAL_FEED, canal)):
        rows = [(0, k, datetime(2025, 11, 1), p) for k, p in enumerate(payloads)] * 2  # every message landed twice
        spark.createDataFrame(rows, "msg_partition int, msg_offset long, received_at timestamp, payload string").write.parquet(f"{tmp_path}/{name}.parquet")
    found = lambda job: sorted((r.source, r.msg_offset, r.pos, r.reason) for r in job(spark, str(tmp_path)).collect())
    trade, other = tables.TRADE_FEED, tables.CANAL_FEED
    assert found(warehouse.order_header_rejects) == sorted([(trade, 1, 0, "no_id"), (trade, 2, 0, "no_user"), (trade, 3, 0, "bad_create_time"), (other, 0, 1, "no_id")])
    assert found(warehouse.user_rejects) == [(trade, 5, 0, "bad_birthday")]
    assert found(warehouse.order_line_rejects) == [(trade, 7, 0, "negative")]
    assert {r.payload for r in warehouse.order_header_rejects(spark, str(tmp_path)).collect()} == {maxwell[1], maxwell[2], maxwell[3], canal[0]}
