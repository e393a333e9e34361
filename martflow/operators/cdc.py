"""Change-data-capture envelopes: decoding, per-table routing and rejects.

Two envelope formats arrive from the broker:

* Maxwell: one row per message in ``data`` (an object), with ``type`` such as
  ``insert``, ``update``, ``delete`` or ``bootstrap-insert``.  A message is
  routed when ``data`` is a non-empty object and ``type`` is not exactly
  ``delete``.
* Canal: ``data`` is an array of rows with every value quoted.  Only messages of
  type exactly ``INSERT`` are routed, one output row per array element.

Routed rows keep their source position ``(msg_partition, msg_offset, pos)``
beside the payload; that position is the change order used by every
"latest change wins" fold downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J

ROUTED_COLUMNS = ["source", "msg_partition", "msg_offset", "pos", "received_at", "table", "type", "ts", "data"]


def decode_envelopes(messages: DataFrame, source: str) -> DataFrame:
    """Parse each envelope once; ``ok`` is true for a JSON object with a string ``table``."""
    v = F.col("_v")
    parsed = messages.select("msg_partition", "msg_offset", "received_at", "payload", J.parse_once("payload").alias("_v"))
    return parsed.select(
        F.lit(source).alias("source"),
        "msg_partition",
        "msg_offset",
        "received_at",
        "payload",
        (v.isNotNull() & J.is_object_text("payload") & J.string_value(v, "$.table").isNotNull()).alias("ok"),
        J.string_value(v, "$.table").alias("table"),
        J.text(v, "$.type").alias("type"),
        J.integer(v, "$.ts").alias("ts"),
        F.col("_v").alias("envelope"),
    )


def change_rejects(decoded: DataFrame) -> DataFrame:
    """Messages whose envelope cannot be decoded, one row per distinct position."""
    return (
        decoded.where(~F.col("ok"))
        .select("source", "msg_partition", "msg_offset", "payload")
        .dropDuplicates(["source", "msg_partition", "msg_offset"])
    )


def maxwell_changes(decoded: DataFrame) -> DataFrame:
    """Routed Maxwell rows (``pos`` is always 0), before position dedup."""
    env = F.col("envelope")
    data_type = J.type_of(env, "$.data")
    passes = (
        F.col("ok")
        & F.coalesce(data_type.startswith("OBJECT<") & (data_type != F.lit("OBJECT<>")), F.lit(False))
        & ~F.col("type").eqNullSafe(F.lit("delete"))
    )
    return decoded.where(passes).select(
        "source",
        "msg_partition",
        "msg_offset",
        F.lit(0).alias("pos"),
        "received_at",
        "table",
        "type",
        "ts",
        J.field(env, "$.data").alias("data"),
    )


def canal_changes(decoded: DataFrame, types: tuple[str, ...] = ("INSERT",)) -> DataFrame:
    """Routed Canal rows: one per element of ``data`` of a message of these types."""
    env = F.col("envelope")
    inserts = decoded.where(F.col("ok") & F.col("type").isin(*types) & J.is_array(env, "$.data"))
    return inserts.select(
        "source",
        "msg_partition",
        "msg_offset",
        "received_at",
        "table",
        "type",
        "ts",
        F.posexplode(F.try_variant_get(env, "$.data", "array<variant>")).alias("pos", "data"),
    ).select(*ROUTED_COLUMNS)


def topic_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each change's topic ``ods_<table>`` and its row as JSON text."""
    return changes.select(*keys, F.concat(F.lit("ods_"), F.col("table")).alias("topic"), J.to_text(F.col("data")).alias("data_json"))


def ods_rows(changes: DataFrame, with_pos: bool) -> DataFrame:
    """Router output: ``topic_rows``, one per position."""
    keys = ["source", "msg_partition", "msg_offset"] + (["pos"] if with_pos else [])
    return topic_rows(changes, keys).dropDuplicates(keys)


def write_ods(rows: DataFrame, out_dir: str) -> None:
    """Write router output in one folder per topic, replacing what is there."""
    rows.write.mode("overwrite").partitionBy("topic").parquet(out_dir)


def of_table(changes: DataFrame, table: str) -> DataFrame:
    return changes.where(F.col("table") == F.lit(table))


def latest_per_key(rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keep each key's row with the greatest change position ``(msg_partition, msg_offset, pos)``.

    ``max`` over a struct led by the position folds repeated messages away and is
    combined map-side, so a hot key never gathers in one task.
    """
    packed = F.struct(
        F.col("msg_partition"), F.col("msg_offset"), F.col("pos"), *[F.col(c) for c in value_cols]
    )
    return rows.groupBy(key).agg(F.max(packed).alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    )
