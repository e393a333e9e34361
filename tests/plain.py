"""Plain-Python reading of the message tables, which tests compare the jobs with."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from martflow.sources import tables


def messages(folder: str, name: str):
    """(position, parsed object or None, text) of each message, in order of position."""
    found = {(r["msg_partition"], r["msg_offset"]): r["payload"] for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()}
    for position, text in sorted(found.items()):
        try:
            value = json.loads(text, parse_float=Decimal)
        except ValueError:
            value = None
        yield position, value if isinstance(value, dict) else None, text


def whole(x) -> int | None:
    return int(x) if not isinstance(x, (bool, Decimal)) and re.fullmatch(r"-?[0-9]+", str(x)) else None


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def time(text) -> datetime | None:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def changes(folder: str, table: str, canal_types: set[str]):
    """(position, row) of the trading feeds' changes to one table, in order."""
    for position, m, _ in messages(folder, tables.TRADE_FEED):
        if m and m.get("table") == table and isinstance(m.get("data"), dict) and m["data"] and m.get("type") != "delete":
            yield (*position, 0), m["data"]
    for position, m, _ in messages(folder, tables.CANAL_FEED):
        if m and m.get("table") == table and m.get("type") in canal_types and isinstance(m.get("data"), list):
            for k, row in enumerate(m["data"]):
                yield (*position, k), row


def lines(folder: str) -> dict[int, dict]:
    found = {}
    for position, row in changes(folder, "order_detail", {"INSERT"}):
        ids = [whole(row.get(c)) for c in ("id", "order_id", "sku_id")]
        price, num = money(row.get("order_price")), whole(row.get("sku_num"))
        if None not in ids and row.get("create_time") and (price is None or price >= 0) and (num is None or num >= 0):
            found[ids[0]] = max(found.get(ids[0], ((-1,),)), (position, ids[1], ids[2], num, time(row["create_time"])))
    return found
