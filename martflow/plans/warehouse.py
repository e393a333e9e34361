"""Batch jobs over the change feeds: routers, dimensions, order facts and the wide table.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
raw message tables, and returns a DataFrame.  Each message is parsed once: the
routed changes are stored per table, and every job reads only the tables it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import timeparts as T
from martflow.operators import cdc, dimensions as D, orders as O
from martflow.plans import settings as S
from martflow.sources import storage, tables


def decoded_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return cdc.decode_envelopes(tables.read_messages(spark, base_dir, name), name)


def routed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed changes of all feeds, one per position, stored in one folder per feed and table."""

    def decoded(name: str) -> DataFrame:
        return cdc.decode_envelopes(storage.distinct_messages(spark, base_dir, name), name)

    def build() -> DataFrame:
        maxwell = [cdc.maxwell_changes(decoded(n)) for n in tables.MAXWELL_FEEDS]
        return maxwell[0].union(maxwell[1]).unionByName(cdc.canal_changes(decoded(tables.CANAL_FEED)))

    return storage.derived(spark, base_dir, "changes", [*tables.MAXWELL_FEEDS, tables.CANAL_FEED], build, ["source", "table"])


def _catalogue(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("source") == tables.CATALOGUE_FEED)


def _trade(changes: DataFrame) -> DataFrame:
    """Changes of the trading tables of both shop databases."""
    return changes.where(F.col("source") != tables.CATALOGUE_FEED)


# ---- routers and rejects -------------------------------------------------------------


def maxwell_ods_router(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maxwell envelopes of both feeds routed to ``ods_<table>``; deletes and empty rows dropped."""
    routed = [cdc.maxwell_changes(decoded_feed(spark, base_dir, n)) for n in tables.MAXWELL_FEEDS]
    return cdc.ods_rows(routed[0].unionByName(routed[1]), with_pos=False)


def canal_ods_router(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canal ``INSERT`` envelopes routed to ``ods_<table>``, one row per inserted row."""
    routed = cdc.canal_changes(decoded_feed(spark, base_dir, tables.CANAL_FEED))
    return cdc.ods_rows(routed, with_pos=True).select("msg_partition", "msg_offset", "pos", "topic", "data_json")


def change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of any feed that are not JSON objects with a string ``table``."""
    feeds = [tables.TRADE_FEED, tables.CANAL_FEED, tables.CATALOGUE_FEED]
    decoded = [decoded_feed(spark, base_dir, n) for n in feeds]
    return cdc.change_rejects(decoded[0].unionByName(decoded[1]).unionByName(decoded[2]))


# ---- dimensions ----------------------------------------------------------------------


def province_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.province(_catalogue(routed_changes(spark, base_dir)))


def trademark_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.trademark(_catalogue(routed_changes(spark, base_dir)))


def category3_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.category3(_catalogue(routed_changes(spark, base_dir)))


def spu_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.spu(_catalogue(routed_changes(spark, base_dir)))


def sku_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.sku(_catalogue(routed_changes(spark, base_dir)))


def sku_parent_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs still carrying a brand, category or SPU name that the parent has since changed."""
    changes = _catalogue(routed_changes(spark, base_dir))
    return D.sku_parent_renames(D.sku(changes), D.trademark(changes), D.category3(changes), D.spu(changes))


def user_dimension(spark: SparkSession, base_dir: str, as_of: str = S.AGE_AS_OF) -> DataFrame:
    return D.user(_trade(routed_changes(spark, base_dir)), as_of)


def _rejected(spark: SparkSession, base_dir: str, rows_of: Callable[[DataFrame], DataFrame], reason: Column) -> DataFrame:
    """Changes of the trading feeds for which ``reason`` is not null, once per position, with
    their feed and the raw message."""
    found, position = [], ["msg_partition", "msg_offset"]
    for name, route in ((tables.TRADE_FEED, cdc.maxwell_changes), (tables.CANAL_FEED, cdc.canal_changes)):
        rows = rows_of(route(decoded_feed(spark, base_dir, name))).select(*position, "pos", reason.alias("reason")).where("reason is not null")
        messages = tables.read_messages(spark, base_dir, name).select(*position, "payload")
        found.append(rows.join(messages, position).distinct().select(F.lit(name).alias("source"), *position, "pos", "reason", "payload"))
    return found[0].union(found[1])


def user_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """User changes quarantined for a missing id or a missing or impossible birthday."""
    reason = F.when(F.col("id").isNull(), "no_id").when(F.col("birthday").isNull(), "bad_birthday")
    return _rejected(spark, base_dir, D.user_rows, reason)


def order_header_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order changes kept out of the header fact: no integer id or user id, or no valid creation time."""
    reason = F.when(F.col("id").isNull(), "no_id").when(F.col("user_id").isNull(), "no_user").when(F.col("create_time").isNull(), "bad_create_time")
    return _rejected(spark, base_dir, O.header_rows, reason)


def order_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line changes kept out of the line fact: no integer ids, no valid time, or a negative value."""
    no_id = F.col("id").isNull() | F.col("order_id").isNull() | F.col("sku_id").isNull()
    reason = F.when(no_id, "no_id").when(F.col("create_time").isNull(), "bad_create_time").when(~F.col("valid"), "negative")
    return _rejected(spark, base_dir, O.line_rows, reason)


# ---- order facts ---------------------------------------------------------------------


def _header_states(changes: DataFrame) -> DataFrame:
    return O.header_states(O.header_rows(_trade(changes)))


def _headers(changes: DataFrame, as_of: str = S.AGE_AS_OF) -> DataFrame:
    """The header fact, with the values of each order's earliest change as ``first_*``."""
    states = _header_states(changes)
    flagged = O.flag_first_orders(states, O.first_orders(states))
    return O.header_facts(O.enrich_headers(flagged, D.province(_catalogue(changes)), D.user(_trade(changes), as_of)))


def _lines(changes: DataFrame) -> DataFrame:
    return O.enrich_lines(O.line_states(O.line_rows(_trade(changes))), D.sku(_catalogue(changes)))


def buyer_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per buyer with the id of their first order."""
    return O.first_orders(_header_states(routed_changes(spark, base_dir)))


def order_header_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state per order with first-order flag and province and user attributes."""
    return _headers(routed_changes(spark, base_dir)).select(*O.HEADER_FACT_COLUMNS)


def flagged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state per order with its day and first-order flag, without province and user attributes."""
    states = _header_states(routed_changes(spark, base_dir))
    return O.flag_first_orders(states, O.first_orders(states)).withColumn("create_date", T.date_of_timestamp(F.col("create_time")))


def order_documents_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day order documents: the enriched header of each order as one JSON document."""
    return O.order_documents(order_header_facts(spark, base_dir))


def order_line_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid state per order line, enriched with its SKU's attributes."""
    return _lines(routed_changes(spark, base_dir))


def order_lines(spark: SparkSession, base_dir: str, before: str | None = None) -> DataFrame:
    """Latest valid state per order line, without its SKU's attributes; as known at the start of the UTC date ``before``."""
    changes = _trade(routed_changes(spark, base_dir))
    if before:
        changes = changes.where(T.day_from(F.col("received_at"), before) < 0)
    return O.line_states(O.line_rows(changes))


def order_lifecycle(spark: SparkSession, base_dir: str, as_of: str = S.AGE_AS_OF) -> DataFrame:
    """Each order from creation to payment, completion or cancellation."""
    changes = routed_changes(spark, base_dir).where(F.col("source") == tables.TRADE_FEED)
    canal = cdc.canal_changes(decoded_feed(spark, base_dir, tables.CANAL_FEED), ("INSERT", "UPDATE"))
    return O.lifecycle(O.header_rows(changes.unionByName(canal)), as_of)


def joined_order_lines(spark: SparkSession, base_dir: str, within_seconds: int | None) -> DataFrame:
    """Header-line pairs of the wide table, before the payment split."""
    changes = routed_changes(spark, base_dir)
    return O.join_headers_lines(_headers(changes), _lines(changes), within_seconds)


def order_wide_facts(spark: SparkSession, base_dir: str, within_seconds: int = S.JOIN_WITHIN_SECONDS) -> DataFrame:
    """Wide order-line rows: lines within the time bound of their header, payment split to the cent."""
    return O.wide_rows(joined_order_lines(spark, base_dir, within_seconds))


def wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide order-line table as reports read it, stored by day.

    The session setting ``martflow.order_wide`` may name the folder of a table kept with
    ``operators.orders.write_order_wide``; otherwise the table is built once per session.
    """
    kept = spark.conf.get("martflow.order_wide", None)
    if kept:
        return spark.read.parquet(kept)
    feeds = [*tables.MAXWELL_FEEDS, tables.CANAL_FEED]
    return storage.derived(spark, base_dir, "order_wide", feeds, lambda: order_wide_facts(spark, base_dir).hint("rebalance", "dt"), ["dt"])


def order_wide_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide table rebuilt with no time bound between header and line."""
    return O.wide_rows(joined_order_lines(spark, base_dir, None))


def unmatched_order_lines(spark: SparkSession, base_dir: str, within_seconds: int = S.JOIN_WITHIN_SECONDS) -> DataFrame:
    """Lines the bounded join drops: no header at all, or a header too far away in time."""
    changes = routed_changes(spark, base_dir)
    lines = O.line_states(O.line_rows(_trade(changes))).select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("create_time").alias("line_time")
    )
    headers = _header_states(changes).select(
        F.col("id").alias("order_id"), F.col("first_create_time").alias("header_time")
    )
    joined = lines.join(headers, "order_id", "left")
    gap = F.unix_seconds("line_time") - F.unix_seconds("header_time")
    return joined.where(F.col("header_time").isNull() | (F.abs(gap) > F.lit(within_seconds))).select(
        "order_detail_id",
        "order_id",
        F.when(F.col("header_time").isNull(), F.lit("no_header")).otherwise(F.lit("outside_window")).alias("reason"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def incomplete_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose joined lines do not add up to the order's list total."""
    wide = wide_table(spark, base_dir)
    line_value = (F.col("sku_price") * F.col("sku_num")).cast("decimal(26,2)")
    per_order = wide.groupBy("order_id").agg(
        F.first("original_total_amount").alias("original_total_amount"),
        F.sum(line_value).cast("decimal(26,2)").alias("lines_amount"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("final_detail_amount").cast("decimal(26,2)").alias("allocated"),
        F.first("final_total_amount").alias("final_total_amount"),
    )
    return per_order.where(~F.col("lines_amount").eqNullSafe(F.col("original_total_amount")))


def missing_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys without a dimension row, with how many fact rows carry each."""
    changes = routed_changes(spark, base_dir)
    headers, lines = _header_states(changes), O.line_states(O.line_rows(_trade(changes)))

    def missing(facts: DataFrame, key: str, dim: DataFrame, name: str) -> DataFrame:
        counts = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_id")).agg(
            F.count(F.lit(1)).alias("n_facts")
        )
        keys = dim.select(F.col("id").alias("key_id"))
        return counts.join(keys, "key_id", "left_anti").select(F.lit(name).alias("dimension"), "key_id", "n_facts")

    return (
        missing(headers, "province_id", D.province(_catalogue(changes)), "province")
        .unionByName(missing(headers, "user_id", D.user(_trade(changes), S.AGE_AS_OF), "user"))
        .unionByName(missing(lines, "sku_id", D.sku(_catalogue(changes)), "sku"))
    )
