"""Change-feed routing and current dimensions on built envelopes."""

from __future__ import annotations

import datetime as dt
import json

from martflow.operators import cdc
from martflow.operators import dimensions as D
from martflow.sources import tables


def _feed(spark, payloads: list[tuple[int, int, str]], source: str):
    # made-up change envelopes for the test
    rows = [(p, o, dt.datetime(2025, 11, 1, 0, 0, o % 60), text) for p, o, text in payloads]
    return cdc.decode_envelopes(spark.createDataFrame(rows, tables.MESSAGE_SCHEMA), source)


def _maxwell(table: str, kind: str, data) -> str:
    return json.dumps({"database": "shop", "table": table, "type": kind, "ts": 1, "data": data})


def test_maxwell_router_drops_deletes_and_empty_rows(spark):
    decoded = _feed(
        spark,
        [
            (0, 1, _maxwell("base_province", "insert", {"id": 1, "name": "a"})),
            (0, 2, _maxwell("base_province", "delete", {"id": 1, "name": "a"})),
            (0, 3, _maxwell("base_province", "update", {})),
            (0, 4, _maxwell("base_province", "bootstrap-insert", {"id": 2, "name": "b"})),
            (0, 5, "{not json"),
            (0, 6, json.dumps({"table": 5, "data": {"id": 1}})),
            (0, 7, _maxwell("base_province", "insert", [1, 2])),
            (0, 4, _maxwell("base_province", "bootstrap-insert", {"id": 2, "name": "b"})),
        ],
        tables.TRADE_FEED,
    )
    routed = cdc.ods_rows(cdc.maxwell_changes(decoded), with_pos=False).collect()
    assert sorted(r["msg_offset"] for r in routed) == [1, 4]
    assert {r["topic"] for r in routed} == {"ods_base_province"}
    rejects = sorted(r["msg_offset"] for r in cdc.change_rejects(decoded).collect())
    assert rejects == [5, 6]


def test_canal_router_emits_one_row_per_inserted_row(spark):
    env = {"database": "shop_b", "table": "order_detail", "type": "INSERT", "isDdl": False}
    decoded = _feed(
        spark,
        [
            (0, 1, json.dumps({**env, "data": [{"id": "1"}, {"id": "2"}]})),
            (0, 2, json.dumps({**env, "type": "UPDATE", "data": [{"id": "1"}]})),
            (0, 3, json.dumps({**env, "data": None})),
            (0, 1, json.dumps({**env, "data": [{"id": "1"}, {"id": "2"}]})),
        ],
        tables.CANAL_FEED,
    )
    routed = cdc.ods_rows(cdc.canal_changes(decoded), with_pos=True).collect()
    assert sorted((r["msg_offset"], r["pos"]) for r in routed) == [(1, 0), (1, 1)]
    assert sorted(json.loads(r["data_json"])["id"] for r in routed) == ["1", "2"]


def test_latest_change_per_key_wins(spark):
    decoded = _feed(
        spark,
        [
            (0, 1, _maxwell("base_province", "insert", {"id": 1, "name": "old", "area_code": "1"})),
            (0, 9, _maxwell("base_province", "update", {"id": "1", "name": "new", "area_code": "2"})),
            (1, 3, _maxwell("base_province", "insert", {"id": 2, "name": "two"})),
            (1, 4, _maxwell("base_province", "insert", {"id": "x", "name": "bad key"})),
            (0, 10, _maxwell("base_province", "delete", {"id": 2, "name": "gone"})),
        ],
        tables.CATALOGUE_FEED,
    )
    rows = {r["id"]: r["name"] for r in D.province(cdc.maxwell_changes(decoded)).collect()}
    assert rows == {1: "new", 2: "two"}


def test_age_bands_and_gender_labels(spark):
    decoded = _feed(
        spark,
        [
            (0, 1, _maxwell("user_info", "insert", {"id": 1, "birthday": "2010-01-01", "gender": "M"})),
            (0, 2, _maxwell("user_info", "insert", {"id": 2, "birthday": "2000-01-01", "gender": "F"})),
            (0, 3, _maxwell("user_info", "insert", {"id": 3, "birthday": "1990-06-15", "gender": None})),
        ],
        tables.CATALOGUE_FEED,
    )
    rows = {r["id"]: (r["age_group"], r["gender_name"]) for r in D.user(cdc.maxwell_changes(decoded), "2025-12-01").collect()}
    assert rows[1] == (D.AGE_LOW, D.GENDER_MALE)
    assert rows[2] == (D.AGE_MID, D.GENDER_FEMALE)
    assert rows[3][0] == D.AGE_HIGH


def test_line_validation_rejects_bad_lines(spark):
    from martflow.operators import orders as O

    line = {"id": 1, "order_id": 1, "sku_id": 1, "order_price": 1.5, "sku_num": 2, "create_time": "2025-11-01 00:00:00"}
    decoded = _feed(
        spark,
        [
            (0, 1, _maxwell("order_detail", "insert", line)),
            (0, 2, _maxwell("order_detail", "insert", {**line, "id": 2, "order_price": -1})),
            (0, 3, _maxwell("order_detail", "insert", {**line, "id": 3, "create_time": "2025-13-01 00:00:00"})),
            (0, 4, _maxwell("order_detail", "insert", {**line, "id": "4.5"})),
            (0, 5, _maxwell("order_detail", "insert", {**line, "id": "5", "sku_num": "3"})),
        ],
        tables.TRADE_FEED,
    )
    valid = {r["msg_offset"]: r["valid"] for r in O.line_rows(cdc.maxwell_changes(decoded)).collect()}
    assert valid == {1: True, 2: False, 3: False, 4: False, 5: True}


def _maxwell_at(table: str, ts: int, data) -> str:
    return json.dumps({"database": "shop", "table": table, "type": "update", "ts": ts, "data": data})


def test_sku_parent_renames_lists_stale_copies(spark):
    # made-up catalogue changes: brand 7 is renamed after SKU 1 was written and before SKU 2
    sku = {"spu_id": 3, "price": "1.00", "sku_name": "s", "tm_id": 7, "category3_id": 5, "create_time": "2025-11-01 00:00:00"}
    decoded = _feed(
        spark,
        [
            (0, 1, _maxwell_at("base_trademark", 10, {"tm_id": 7, "tm_name": "old"})),
            (0, 2, _maxwell_at("base_category3", 10, {"id": 5, "name": "cat"})),
            (0, 3, _maxwell_at("sku_info", 20, {**sku, "id": 1})),
            (0, 4, _maxwell_at("base_trademark", 30, {"tm_id": 7, "tm_name": "new"})),
            (0, 5, _maxwell_at("sku_info", 40, {**sku, "id": 2})),
            (0, 6, _maxwell_at("spu_info", 50, {"id": 3, "spu_name": "late spu"})),
            (0, 7, _maxwell_at("sku_info", 60, {**sku, "id": 4, "tm_id": 99, "spu_id": None})),
        ],
        tables.CATALOGUE_FEED,
    )
    changes = cdc.maxwell_changes(decoded)
    got = sorted(
        tuple(r)
        for r in D.sku_parent_renames(D.sku(changes), D.trademark(changes), D.category3(changes), D.spu(changes)).collect()
    )
    # brute force over the dimension rows: compare each copied name with the parent's current one
    skus = {r["id"]: r for r in D.sku(changes).collect()}
    current = {
        "trademark": {r["id"]: r["tm_name"] for r in D.trademark(changes).collect()},
        "category3": {r["id"]: r["name"] for r in D.category3(changes).collect()},
        "spu": {r["id"]: r["spu_name"] for r in D.spu(changes).collect()},
    }
    cols = {"trademark": ("tm_id", "tm_name"), "category3": ("category3_id", "category3_name"), "spu": ("spu_id", "spu_name")}
    want = sorted(
        (sid, parent, s[key], s[name], current[parent][s[key]])
        for sid, s in skus.items()
        for parent, (key, name) in cols.items()
        if s[key] in current[parent] and s[name] != current[parent][s[key]]
    )
    assert got == want
    assert ("trademark", 1) in {(p, sid) for sid, p, *_ in got}
    assert ("trademark", 2) not in {(p, sid) for sid, p, *_ in got}
    assert {sid for sid, p, *_ in got if p == "spu"} == {1, 2}
