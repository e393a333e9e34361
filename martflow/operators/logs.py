"""App-log decoding, validation, start/event split and daily active devices.

A log line is valid when its payload is a JSON object whose ``common.mid`` is a
non-empty string and whose ``ts`` is an integer (bare or quoted digits).  A
line whose object holds a ``start`` object, even an empty one, is a start log;
everything else is an event log.  Daily active devices (DAU) are counted per
device ``mid`` and UTC day, from the device's first start log of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import timeparts as T

START = "start"
EVENT = "event"

REASON_BAD_JSON = "bad_json"
REASON_NO_MID = "no_mid"
REASON_BAD_TS = "bad_ts"


def decode_logs(messages: DataFrame) -> DataFrame:
    """Parse each message once and attach validity, kind and the DAU fields.

    Output keeps ``msg_partition, msg_offset, received_at, payload`` and adds
    ``reason`` (NULL for valid lines), ``kind``, ``mid``, ``uid``, ``ar``,
    ``ch``, ``vc``, ``page``, ``ts``, ``dt``, ``hr`` and ``body``, the whole parsed object.
    """
    v = F.col("_v")
    parsed = messages.select(
        "msg_partition",
        "msg_offset",
        "received_at",
        "payload",
        J.parse_once("payload").alias("_v"),
    )
    mid_ok = J.string_value(v, "$.common.mid")
    decoded = parsed.select(
        "msg_partition",
        "msg_offset",
        "received_at",
        "payload",
        (v.isNotNull() & J.is_object_text("payload")).alias("_obj"),
        F.when(mid_ok != F.lit(""), mid_ok).alias("mid"),
        J.integer(v, "$.ts").alias("ts"),
        F.when(J.is_object(v, "$.start"), F.lit(START)).otherwise(F.lit(EVENT)).alias("kind"),
        J.text(v, "$.common.uid").alias("uid"),
        J.text(v, "$.common.ar").alias("ar"),
        J.text(v, "$.common.ch").alias("ch"),
        J.text(v, "$.common.vc").alias("vc"),
        J.string_value(v, "$.page.page_id").alias("page"),
        v.alias("body"),
    )
    reason = (
        F.when(~F.col("_obj"), F.lit(REASON_BAD_JSON))
        .when(F.col("mid").isNull(), F.lit(REASON_NO_MID))
        .when(F.col("ts").isNull(), F.lit(REASON_BAD_TS))
    )
    return decoded.select(
        "msg_partition",
        "msg_offset",
        "received_at",
        "payload",
        reason.alias("reason"),
        "kind",
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        "page",
        "ts",
        T.date_of_millis(F.col("ts")).alias("dt"),
        T.hour_of_millis(F.col("ts")).alias("hr"),
        "body",
    )


def valid_logs(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def start_logs(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull() & (F.col("kind") == F.lit(START)))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One message per broker position: copies of a (partition, offset) count once.

    Deduplicating the raw records before decoding means each payload is parsed
    once, after the shuffle, by as many tasks as there are shuffle partitions.
    """
    return messages.dropDuplicates(["msg_partition", "msg_offset"])


def archive_rows(decoded: DataFrame) -> DataFrame:
    """The archive columns of valid lines; decode ``distinct_messages`` to count copies once."""
    return valid_logs(decoded).select(
        "msg_partition", "msg_offset", "kind", "mid", "uid", "ts", "dt", "hr", F.col("payload").alias("line")
    )


def reject_rows(decoded: DataFrame) -> DataFrame:
    """One quarantine row per invalid message, with the first reason that applies."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "reason", F.col("payload").alias("line")
    )


def _first_start() -> Column:
    # min over a struct led by (ts, partition, offset) picks the earliest start log,
    # ties broken by position; the aggregate is combined map-side, so a device that
    # sends a large share of all lines never lands in one task.
    return F.min(
        F.struct(
            F.col("ts"),
            F.col("msg_partition"),
            F.col("msg_offset"),
            F.col("received_at"),
            F.col("uid"),
            F.col("ar"),
            F.col("ch"),
            F.col("vc"),
            F.col("hr"),
        )
    ).alias("_first")


def device_days(decoded: DataFrame) -> DataFrame:
    """The devices active on each day with the hour of their first start (``dt``, ``mid``, ``hr``), for counts.

    A minimum over one number is a hash aggregate, where ``daily_devices`` has to sort.
    """
    first = start_logs(decoded).groupBy("dt", "mid").agg(F.min("ts").alias("ts"))
    return first.select("dt", "mid", T.hour_of_millis(F.col("ts")).alias("hr"))


def daily_devices(decoded: DataFrame, with_position: bool = False) -> DataFrame:
    """Daily active devices: one row per (dt, mid) from the device's first start that day.

    Columns ``mid, uid, ar, ch, vc, dt, hr, mi, ts``; with ``with_position`` also
    ``msg_partition, msg_offset, received_at`` of the chosen start log.
    Repeated messages do not change the result, so no separate dedup pass is needed.
    """
    grouped = start_logs(decoded).groupBy("dt", "mid").agg(_first_start())
    cols = [
        F.col("mid"),
        F.col("_first.uid").alias("uid"),
        F.col("_first.ar").alias("ar"),
        F.col("_first.ch").alias("ch"),
        F.col("_first.vc").alias("vc"),
        F.col("dt"),
        F.col("_first.hr").alias("hr"),
        F.lit("00").alias("mi"),
        F.col("_first.ts").alias("ts"),
    ]
    if with_position:
        cols += [
            F.col("_first.msg_partition").alias("msg_partition"),
            F.col("_first.msg_offset").alias("msg_offset"),
            F.col("_first.received_at").alias("received_at"),
        ]
    return grouped.select(*cols)
