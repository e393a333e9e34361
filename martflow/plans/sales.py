"""Dashboard and analysis jobs over the order facts and the wide order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators import logs as L
from martflow.operators import metrics as M
from martflow.operators import search as Q
from martflow.plans import logs, settings as S, warehouse as W

AMOUNT = M.AMOUNT
def _zero_amount():
    return F.lit(0).cast(AMOUNT)


def order_amount_daily(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    """Paid amount per day from the allocated line amounts; every span date gets a row."""
    return amounts_daily(W.wide_table(spark, base_dir), span)


def amounts_daily(wide: DataFrame, span: tuple[str, str]) -> DataFrame:
    daily = wide.groupBy("dt").agg(M.amount_sum().alias("order_amount"))
    return M.fill_span(daily, span, {"order_amount": _zero_amount()})


def order_amount_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount per day and UTC hour of the order's creation."""
    wide = W.wide_table(spark, base_dir)
    return M.amount_by_hour(wide)


def order_amount_hour_vs_yesterday(
    spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN
) -> DataFrame:
    return M.hour_vs_yesterday(order_amount_hourly(spark, base_dir), "order_amount", span, _zero_amount())


def daily_summary(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    return summary(L.device_days(logs.decoded_logs(spark, base_dir)), W.wide_table(spark, base_dir), span)


def summary(devices: DataFrame, wide: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Three labelled rows per span date: active devices, new devices and order amount."""
    parts = [
        ("dau", "新增日活", M.dau_daily_total(devices, span), "dau"),
        ("new_mid", "新增设备", M.new_devices_daily(devices, span), "new_mid"),
        ("order_amount", "新增交易额", amounts_daily(wide, span), "order_amount"),
    ]
    dates = M.date_span(devices.sparkSession, *span)
    out = None
    for key, label, df, col in parts:
        rows = dates.join(df.select("dt", F.col(col).alias("_v")), "dt", "left").select(
            "dt",
            F.lit(key).alias("id"),
            F.lit(label).alias("name"),
            F.coalesce(F.col("_v").cast(AMOUNT), _zero_amount()).alias("value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _volume(wide: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    return wide.groupBy(*keys).agg(
        *(extra or []),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        M.amount_sum().alias("amount"),
    )


def sales_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, orders and paid amount per day and province name, for the map view."""
    return _volume(W.wide_table(spark, base_dir), ["dt", "province_name"])


def sales_by_brand_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, orders and paid amount per day and brand id."""
    out = _volume(W.wide_table(spark, base_dir), ["dt", "tm_id"], [F.min("tm_name").alias("tm_name")])
    return out.select("dt", "tm_id", "tm_name", "units", "orders", "amount")


def sales_by_category3_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, orders and paid amount per day and leaf category id."""
    out = _volume(
        W.wide_table(spark, base_dir), ["dt", "category3_id"], [F.min("category3_name").alias("category3_name")]
    )
    return out.select("dt", "category3_id", "category3_name", "units", "orders", "amount")


def demographic_sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and paid amount per day, buyer age band and gender."""
    return (
        W.wide_table(spark, base_dir)
        .groupBy("dt", "user_age_group", "user_gender")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sku_num").cast("bigint").alias("units"),
            M.amount_sum().alias("amount"),
        )
    )


def top_skus_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest paid amount per day, ties broken by smallest id.

    SKUs are aggregated first, so the ranking window sees one row per
    (day, SKU); the rank filter plans as a per-partition group limit.
    """
    per_sku = (
        W.wide_table(spark, base_dir)
        .where(F.col("sku_id").isNotNull())
        .groupBy("dt", "sku_id")
        .agg(M.amount_sum().alias("amount"), F.sum("sku_num").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("dt").orderBy(F.col("amount").desc(), F.col("sku_id").asc())
    ranked = per_sku.withColumn("sku_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("sku_rank") <= k).select("dt", "sku_rank", "sku_id", "amount", "units")


def _breakdown(spark: SparkSession, base_dir: str, column: str, keyword: str) -> DataFrame:
    wide = W.wide_table(spark, base_dir)
    hits = wide.where(Q.matches(F.col("sku_name"), keyword))
    counts = hits.groupBy("dt", F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("value"))
    day_total = F.sum("value").over(Window.partitionBy("dt"))
    pct = F.round(F.lit(100).cast("decimal(20,0)") * F.col("value") / day_total, 2).cast("double")
    return counts.select("dt", "name", "value", pct.alias("pct"))


def sales_by_gender(spark: SparkSession, base_dir: str, keyword: str = S.BREAKDOWN_KEYWORD) -> DataFrame:
    """Gender breakdown of the wide rows whose product name matches ``keyword``, per day."""
    return _breakdown(spark, base_dir, "user_gender", keyword)


def sales_by_age_band(spark: SparkSession, base_dir: str, keyword: str = S.BREAKDOWN_KEYWORD) -> DataFrame:
    """Age-band breakdown of the wide rows whose product name matches ``keyword``, per day."""
    return _breakdown(spark, base_dir, "user_age_group", keyword)


def new_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time buyers per day of order creation, with all orders and first-order payments."""
    h = W.order_header_facts(spark, base_dir)
    first = F.col("if_first_order") == F.lit("1")
    return h.groupBy(F.col("create_date").alias("dt")).agg(
        F.count(F.when(first, F.lit(1))).alias("new_buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(first, F.col("final_total_amount"))), _zero_amount()).cast(AMOUNT).alias(
            "first_order_amount"
        ),
    )


def approx_distinct_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per day of order creation."""
    h = W.order_header_facts(spark, base_dir)
    return M.approx_distinct_by(h.withColumnRenamed("create_date", "dt"), ["dt"], "user_id", "buyers_est")


def order_count_sliding_window(
    spark: SparkSession, base_dir: str, length: str = "20 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Orders and their paid totals per sliding window of creation time."""
    h = W.order_header_facts(spark, base_dir)
    return M.sliding_counts(h, "create_time", length, slide)


def _sale_matches(spark: SparkSession, base_dir: str, keyword: str) -> DataFrame:
    return W.wide_table(spark, base_dir).where(Q.matches(F.col("sku_name"), keyword))


def sale_detail_page(
    spark: SparkSession,
    base_dir: str,
    date: str = S.SALE_DETAIL_DATE,
    keyword: str = S.SALE_DETAIL_KEYWORD,
    start: int = S.SALE_DETAIL_START,
    size: int = S.SALE_DETAIL_SIZE,
) -> DataFrame:
    """One page of a day's matching order lines, ordered by line id, with buyer attributes."""
    hits = _sale_matches(spark, base_dir, keyword).where(F.col("dt") == F.to_date(F.lit(date)))
    users = W.user_dimension(spark, base_dir).select(F.col("id").alias("user_id"), "user_level")
    page = Q.sorted_page(
        hits,
        [F.col("order_detail_id").asc()],
        start,
        size,
        ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age_group", "sku_price",
         "sku_name", "tm_id", "dt"],
    )
    return page.join(users, "user_id", "left").select(
        "pos",
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "user_gender",
        F.col("user_age_group").alias("user_age"),
        "user_level",
        "sku_price",
        "sku_name",
        F.col("tm_id").alias("sku_tm_id"),
        "dt",
    )


def sale_detail_total(
    spark: SparkSession, base_dir: str, keyword: str = S.SALE_DETAIL_KEYWORD, span: tuple[str, str] = S.REPORT_SPAN
) -> DataFrame:
    """Matching order lines per day; every span date and every other wide-table date gets a row."""
    wide = W.wide_table(spark, base_dir)
    hit = Q.matches(F.col("sku_name"), keyword)
    daily = wide.groupBy("dt").agg(F.count(F.when(hit, F.lit(1))).alias("total"))
    return M.fill_span(daily, span, {"total": F.lit(0).cast("bigint")})
