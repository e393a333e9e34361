"""Order facts: header and line decoding, first-order flag, enrichment, the wide table
and the split of each order's paid total across its lines.

Money is ``decimal(16,2)`` on the way in and integer cents inside the payment
split, so every share is exact and the shares of a complete order add up to
its paid total to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import timeparts as T
from martflow.operators.cdc import of_table

MONEY = "decimal(16,2)"
CENTS = "decimal(38,0)"

_POSITION = ["msg_partition", "msg_offset", "pos"]

ORDER_CREATED, ORDER_PAID, ORDER_CANCELLED, ORDER_DONE = "1001", "1002", "1003", "1004"

HEADER_VALUES = [
    "province_id",
    "order_status",
    "user_id",
    "final_total_amount",
    "benefit_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "expire_time",
    "create_time",
    "operate_time",
]

LINE_VALUES = ["order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]

WIDE_COLUMNS = [
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "sku_price",
    "sku_num",
    "sku_name",
    "benefit_reduce_amount",
    "feight_fee",
    "original_total_amount",
    "final_total_amount",
    "final_detail_amount",
    "if_first_order",
    "province_name",
    "province_area_code",
    "user_age_group",
    "user_gender",
    "dt",
    "spu_id",
    "tm_id",
    "category3_id",
    "spu_name",
    "tm_name",
    "category3_name",
]


def header_rows(changes: DataFrame) -> DataFrame:
    """Decoded ``order_info`` changes with ``valid`` marking rows that may enter the fact."""
    d = F.col("data")
    rows = of_table(changes, "order_info").select(
        *_POSITION,
        "received_at",
        J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.province_id").alias("province_id"),
        J.text(d, "$.order_status").alias("order_status"),
        J.integer(d, "$.user_id").alias("user_id"),
        J.money(d, "$.final_total_amount").alias("final_total_amount"),
        J.money(d, "$.benefit_reduce_amount").alias("benefit_reduce_amount"),
        J.money(d, "$.original_total_amount").alias("original_total_amount"),
        J.money(d, "$.feight_fee").alias("feight_fee"),
        T.utc_timestamp(J.text(d, "$.expire_time")).alias("expire_time"),
        T.utc_timestamp(J.text(d, "$.create_time")).alias("create_time"),
        T.utc_timestamp(J.text(d, "$.operate_time")).alias("operate_time"),
    )
    valid = F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("create_time").isNotNull()
    return rows.withColumn("valid", valid)


def line_rows(changes: DataFrame) -> DataFrame:
    """Decoded ``order_detail`` changes with ``valid`` marking rows that may enter the fact.

    A line is rejected without integer ids, without a valid ``create_time``, or
    with a negative price or quantity.
    """
    d = F.col("data")
    rows = of_table(changes, "order_detail").select(
        *_POSITION,
        "received_at",
        J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.order_id").alias("order_id"),
        J.integer(d, "$.sku_id").alias("sku_id"),
        J.money(d, "$.order_price").alias("order_price"),
        J.integer(d, "$.sku_num").alias("sku_num"),
        J.text(d, "$.sku_name").alias("sku_name"),
        T.utc_timestamp(J.text(d, "$.create_time")).alias("create_time"),
    )
    valid = (
        F.col("id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("sku_id").isNotNull()
        & F.col("create_time").isNotNull()
        & F.coalesce(F.col("order_price") >= 0, F.lit(True))
        & F.coalesce(F.col("sku_num") >= 0, F.lit(True))
    )
    return rows.withColumn("valid", valid)


def _packed(values: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in _POSITION], *[F.col(c) for c in values])


def header_states(headers: DataFrame) -> DataFrame:
    """Per order id, the values of its latest valid change and of its earliest one.

    ``first_*`` columns hold status, amounts and ``create_time`` of the earliest
    change: what the order looked like when it was created.  Both ends come
    from one map-side-combined aggregate.
    """
    valid = headers.where(F.col("valid"))
    agg = valid.groupBy("id").agg(
        F.max(_packed(HEADER_VALUES)).alias("_last"), F.min(_packed(HEADER_VALUES)).alias("_first")
    )
    firsts = ["order_status", "final_total_amount", "benefit_reduce_amount", "original_total_amount",
              "feight_fee", "create_time"]
    return agg.select(
        "id",
        *[F.col(f"_last.{c}").alias(c) for c in HEADER_VALUES],
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in firsts],
    )


def lifecycle(headers: DataFrame, as_of: str) -> DataFrame:
    """When each order was paid, cancelled and done, and whether it was overdue by ``as_of`` (a UTC date).

    ``headers`` must hold updates too. A step's time is the earliest ``operate_time`` among the changes with its status.
    """
    times = {"paid_time": ORDER_PAID, "cancelled_time": ORDER_CANCELLED, "done_time": ORDER_DONE}
    reached = [F.min(F.when(F.col("order_status") == status, F.col("operate_time"))).alias(name) for name, status in times.items()]
    last = F.max(_packed(["user_id", "create_time", "order_status", "expire_time"])).alias("last")
    overdue = (F.col("last.order_status") == ORDER_CREATED) & (F.unix_seconds("last.expire_time") < F.unix_date(F.lit(as_of).cast("date")) * T.SEC_PER_DAY)
    return headers.where("valid").groupBy("id").agg(last, *reached).select(
        "id", "last.user_id", "last.create_time", "last.order_status", *times,
        (F.unix_seconds("paid_time") - F.unix_seconds("last.create_time")).alias("seconds_to_pay"), F.coalesce(overdue, F.lit(False)).alias("overdue"),
    )


def first_orders(states: DataFrame) -> DataFrame:
    """Buyer status: per user, the order with the smallest ``(create_time, id)``."""
    return states.groupBy("user_id").agg(F.min(F.struct("create_time", "id")).alias("_f")).select(
        "user_id", F.lit("1").alias("if_consumed"), F.col("_f.id").alias("first_order_id")
    )


def flag_first_orders(states: DataFrame, buyers: DataFrame, id_col: str = "id") -> DataFrame:
    """``if_first_order`` is ``'1'`` exactly for the order recorded as the user's first.

    The join is on ``user_id`` against one row per buyer, so a reseller with a
    large share of all orders only enlarges the streamed side, which adaptive
    execution splits when it is skewed.
    """
    joined = states.join(buyers.select("user_id", "first_order_id"), "user_id", "left")
    flag = F.when(F.col(id_col) == F.col("first_order_id"), F.lit("1")).otherwise(F.lit("0"))
    return joined.withColumn("if_first_order", flag).drop("first_order_id")


def enrich_headers(flagged: DataFrame, province: DataFrame, users: DataFrame) -> DataFrame:
    """Add province and user attributes by left joins; rows without a match keep NULLs."""
    prov = province.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
    )
    usr = users.select(
        F.col("id").alias("user_id"),
        F.col("age_group").alias("user_age_group"),
        F.col("gender_name").alias("user_gender"),
    )
    return flagged.join(prov, "province_id", "left").join(usr, "user_id", "left")


HEADER_FACT_COLUMNS = [
    "id",
    "province_id",
    "order_status",
    "user_id",
    "final_total_amount",
    "benefit_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "expire_time",
    "create_time",
    "operate_time",
    "create_date",
    "create_hour",
    "if_first_order",
    "province_name",
    "province_area_code",
    "province_iso_code",
    "user_age_group",
    "user_gender",
]


def header_facts(enriched: DataFrame) -> DataFrame:
    """Order-header fact columns, with ``create_date`` and two-digit ``create_hour`` (UTC)."""
    return enriched.select(
        *[c for c in HEADER_FACT_COLUMNS if c not in ("create_date", "create_hour")],
        T.date_of_timestamp(F.col("create_time")).alias("create_date"),
        T.hour_of_timestamp(F.col("create_time")).alias("create_hour"),
        *[c for c in enriched.columns if c.startswith("first_")],
    ).select(*HEADER_FACT_COLUMNS, *[c for c in enriched.columns if c.startswith("first_")])


def document(columns: list[str]) -> Column:
    """The columns as JSON text, times in UTC."""
    return F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"})


def order_documents(facts: DataFrame) -> DataFrame:
    """One JSON document per order id, keyed by the order's creation day.

    The document holds every header-fact column, times as UTC text and amounts as
    exact decimals, so a document store or search index can take it as is.  It is a
    projection of the header fact: no shuffle beyond the fact's own.
    """
    return facts.select(
        "create_date",
        F.col("id").alias("order_id"),
        document(HEADER_FACT_COLUMNS).alias("doc"),
    )


def line_states(lines: DataFrame) -> DataFrame:
    """One row per line id from its latest valid change."""
    valid = lines.where(F.col("valid"))
    return valid.groupBy("id").agg(F.max(_packed(LINE_VALUES)).alias("_last")).select(
        "id", *[F.col(f"_last.{c}").alias(c) for c in LINE_VALUES]
    )


def enrich_lines(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add SPU, brand and category attributes of each line's SKU (left join on ``sku_id``)."""
    sku = skus.select(
        F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    )
    return lines.join(sku, "sku_id", "left").select(
        "id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time",
        "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    )


def _header_side(headers: DataFrame) -> DataFrame:
    """Header columns of the wide table; status, amounts and time as at creation."""
    return headers.select(
        F.col("id").alias("order_id"),
        F.col("first_order_status").alias("order_status"),
        F.col("first_create_time").alias("create_time"),
        "user_id",
        F.col("first_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("first_feight_fee").alias("feight_fee"),
        F.col("first_original_total_amount").alias("original_total_amount"),
        F.col("first_final_total_amount").alias("final_total_amount"),
        "if_first_order",
        "province_name",
        "province_area_code",
        "user_age_group",
        "user_gender",
        T.date_of_timestamp(F.col("first_create_time")).alias("dt"),
    )


def _line_side(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        F.col("create_time").alias("line_create_time"),
        "sku_id",
        F.col("order_price").alias("sku_price"),
        "sku_num",
        "sku_name",
        "spu_id",
        "tm_id",
        "category3_id",
        "spu_name",
        "tm_name",
        "category3_name",
    )


def join_headers_lines(headers: DataFrame, lines: DataFrame, within_seconds: int | None) -> DataFrame:
    """Equi-join lines to their order header; with ``within_seconds``, only lines whose
    ``create_time`` lies at most that many seconds from the header's (inclusive)."""
    h = _header_side(headers)
    l = _line_side(lines)
    joined = l.join(h, "order_id", "inner")
    if within_seconds is not None:
        gap = F.abs(F.unix_seconds("line_create_time") - F.unix_seconds("create_time"))
        joined = joined.where(gap <= F.lit(within_seconds))
    return joined.drop("line_create_time")


def cents(amount: Column) -> Column:
    """Exact integer cents of a ``decimal(16,2)`` amount."""
    return (amount * F.lit(100)).cast(CENTS)


def floor_div(n: Column, d: Column) -> Column:
    """Exact integer division rounded toward minus infinity, on ``decimal(38,0)`` values.

    ``n - pmod(n, d)`` is a multiple of ``d``, so the division below is exact.
    """
    n = n.cast(CENTS)
    d = d.cast(CENTS)
    return F.when(d != 0, ((n - F.pmod(n, d)) / d).cast(CENTS))


def proportional_share(f_cents: Column, a_cents: Column, o_cents: Column) -> Column:
    """``floor((2·F·a + O) / (2·O))`` in cents: ``F·a/O`` rounded to the cent, halves up."""
    return floor_div(F.lit(2) * f_cents * a_cents + o_cents, F.lit(2) * o_cents)


def line_value() -> Column:
    """``sku_price × sku_num`` of a wide row in cents."""
    return (cents(F.col("sku_price")) * F.col("sku_num").cast(CENTS)).cast(CENTS)


def allocated(wide: DataFrame) -> DataFrame:
    """Per order, the sums in cents of the values and shares of its rows so far."""
    sums = F.sum(line_value()).cast(CENTS).alias("value_before"), F.sum(cents(F.col("final_detail_amount"))).cast(CENTS).alias("share_before")
    return wide.groupBy("order_id").agg(*sums)


def allocate_payment(wide: DataFrame, split_before: DataFrame | None = None) -> DataFrame:
    """Split each order's paid total ``F`` across its rows, walking them by ``order_detail_id``.

    With list total ``O`` and row value ``a = sku_price × sku_num``, a row whose
    ``a`` equals ``O`` minus the earlier rows' values closes the order and takes
    ``F`` minus the earlier shares; every other row takes ``F·a/O`` rounded to
    the cent, halves up.  ``O = 0`` gives NULL.  Orders are small, so the
    per-order window never gathers a large group in one task.

    ``split_before`` holds the sums of rows that were split earlier, see ``allocated``; they
    count as if they came first.

    The sum of the earlier shares is kept without recursion: after a closing
    row it is exactly ``F``, plus the proportional shares of the rows since
    then.  (Spark column names are case-insensitive, hence the long names.)
    """
    w = Window.partitionBy("order_id").orderBy("order_detail_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    if split_before is None:
        step = wide.withColumns({c: F.lit(0).cast(CENTS) for c in ("value_before", "share_before")})
    else:
        step = wide.join(split_before, "order_id", "left").fillna(0, ["value_before", "share_before"])
    step = (
        step.withColumn("_value", line_value())
        .withColumn("_list_total", cents(F.col("original_total_amount")))
        .withColumn("_paid_total", cents(F.col("final_total_amount")))
    )
    step = step.withColumn("_value_upto", F.sum("_value").over(upto).cast(CENTS))
    step = step.withColumn("_closes", F.col("_value").isNotNull() & (F.col("value_before") + F.col("_value_upto") == F.col("_list_total")))
    step = step.withColumn(
        "_prop",
        F.when(
            F.col("_list_total") != 0,
            proportional_share(F.col("_paid_total"), F.col("_value"), F.col("_list_total")),
        ),
    )
    step = step.withColumn("_open_prop", F.when(F.col("_closes"), F.lit(0)).otherwise(F.col("_prop")).cast(CENTS))
    step = step.withColumn("_open_upto", F.sum("_open_prop").over(upto).cast(CENTS))
    step = step.withColumn(
        "_open_at_close", F.last(F.when(F.col("_closes"), F.col("_open_upto")), ignorenulls=True).over(before)
    )
    open_before = F.col("_open_upto") - F.col("_open_prop")
    earlier = F.when(
        F.col("_open_at_close").isNotNull(), F.col("_paid_total") + open_before - F.col("_open_at_close")
    ).otherwise(F.col("share_before") + open_before)
    share = (
        F.when(F.col("_list_total") == 0, F.lit(None))
        .when(F.col("_closes"), F.col("_paid_total") - earlier)
        .otherwise(F.col("_prop"))
    )
    result = step.withColumn("final_detail_amount", (share.cast(CENTS) / F.lit(100)).cast(MONEY))
    return result.drop(
        "_value", "_list_total", "_paid_total", "_value_upto", "_closes", "_prop", "_open_prop", "_open_upto",
        "_open_at_close", "value_before", "share_before",
    )


def wide_rows(joined: DataFrame) -> DataFrame:
    return allocate_payment(joined.withColumn("final_detail_amount", F.lit(None).cast(MONEY))).select(*WIDE_COLUMNS)


def write_order_wide(wide: DataFrame, out_dir: str) -> None:
    """Write wide rows in one folder a day, replacing only the days present."""
    days = wide.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("dt").parquet(out_dir)
