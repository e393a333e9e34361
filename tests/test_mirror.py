"""The copy of the source databases against a plain replay of their feeds."""

from __future__ import annotations

import json
from decimal import Decimal

import plain
import pytest

from martflow.operators.cdc import decode_envelopes
from martflow.sources import tables
from martflow.streaming import mirror

FEEDS = [tables.TRADE_FEED, tables.CANAL_FEED, tables.CATALOGUE_FEED]


def _replayed(folder: str) -> dict:
    last = {}
    for feed in FEEDS:
        for position, m, _ in plain.messages(folder, feed):
            data, kind = (m or {}).get("data"), (m or {}).get("type")
            if feed == tables.CANAL_FEED:
                rows, used = data if isinstance(data, list) else [], kind in ("INSERT", "UPDATE", "DELETE")
            else:
                rows, used = [data] if isinstance(data, dict) else [], True
            for k, row in enumerate(rows if used else []):
                key = plain.whole(row.get("tm_id" if m.get("table") == "base_trademark" else "id"))
                if isinstance(m.get("database"), str) and isinstance(m.get("table"), str) and key is not None:
                    change = (*position, k), None if kind in ("delete", "DELETE") else row
                    place = m["database"], m["table"], key
                    last[place] = max(last.get(place, ((-1,), None)), change, key=lambda c: c[0])
    return {place: row for place, (_, row) in last.items() if row is not None}


def _found(rows) -> dict:
    found = [((r.database_name, r.table_name, r.row_id), json.loads(r.data_json, parse_float=Decimal)) for r in rows.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copy_equals_a_replay(spark, data_root, scratch_dir, name):
    folder = f"{data_root}/{name}"
    landing = {feed: f"{scratch_dir}/{feed}" for feed in FEEDS}

    def land(condition: str) -> None:
        for feed in FEEDS:
            tables.read_messages(spark, folder, feed).where(condition).coalesce(2).write.mode("append").parquet(landing[feed])
        changes = [mirror.row_changes(decode_envelopes(tables.stream_messages(spark, landing[feed]), feed), feed) for feed in FEEDS]
        mirror.mirror(changes[0].union(changes[1]).union(changes[2]), f"{scratch_dir}/copy", f"{scratch_dir}/checkpoint")

    want = _replayed(folder)
    for condition in ("msg_offset % 3 = 1", "msg_offset % 3 != 1", "msg_offset % 5 = 0"):  # out of order, and then some again
        land(condition)
    assert _found(mirror.current_rows(spark, f"{scratch_dir}/copy")) == want
    own = _found(mirror.current_rows(spark, f"{scratch_dir}/copy", ["shop.sku_info"]))
    assert own == {place: row for place, row in want.items() if place[:2] == ("shop", "sku_info")} and own


def test_deleted_and_set_again(spark):
    def rows(source: str, *messages: dict) -> list:  # made-up changes
        lines = [(0, k, None, json.dumps({"database": "d", "table": "t", **m})) for k, m in enumerate(messages)]
        schema = "msg_partition int, msg_offset long, received_at timestamp, payload string"
        found = mirror.row_changes(decode_envelopes(spark.createDataFrame(lines, schema), source), source)
        return [(r.row_id, r.msg_offset, r.pos, r.data_json and json.loads(r.data_json)) for r in found.orderBy("msg_offset", "pos").collect()]

    one, two = {"id": 1}, {"id": "2", "x": 1.5}
    assert rows("maxwell", {"type": "insert", "data": one}, {"type": "delete", "data": one}, {"type": "DELETE", "data": two}, {"data": {}}, {"data": {"id": 1.5}}, {"data": one, "database": None}) == [
        (1, 0, 0, one), (1, 1, 0, None), (2, 2, 0, two),
    ]
    assert rows(tables.CANAL_FEED, {"type": "INSERT", "data": [one, two]}, {"type": "DELETE", "data": [7, two]}, {"type": "insert", "data": [one]}) == [(1, 0, 0, one), (2, 0, 1, two), (2, 1, 1, None)]
