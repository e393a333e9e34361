"""What is bought together, the prices a SKU has had, how often it is seen and bought, and how much will be needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import timeparts as T
from martflow.operators import logs as L
from martflow.operators.metrics import AMOUNT

BLOCK = 64
_POSITION = ["msg_partition", "msg_offset"]


def bought_together(lines: DataFrame, most: int = 10) -> DataFrame:
    """For each SKU the ``most`` others that share the most orders with it, ties going to the smaller id.

    Orders with the same SKUs are counted first and paired once. The pairs of a huge order are formed in blocks
    of SKUs that are dealt to all tasks, each pair from one side only.
    """
    baskets = lines.select("order_id", "sku_id").distinct().groupBy("order_id").agg(F.sort_array(F.collect_list("sku_id")).alias("skus"))
    baskets = baskets.groupBy("skus").agg(F.count("*").alias("n"))
    orders = baskets.select(F.explode("skus").alias("sku_id"), "n").groupBy("sku_id").agg(F.sum("n").alias("orders"))

    starts = F.sequence(F.lit(1), F.size("skus"), F.lit(BLOCK))
    blocks = baskets.where(F.size("skus") > 1).withColumn("blocks", F.transform(starts, lambda at: F.slice("skus", at, BLOCK)))
    blocks = blocks.select("n", "blocks", F.posexplode("blocks").alias("at", "left"))
    blocks = blocks.select("n", "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right")).repartition("left", "right")
    pairs = blocks.select("n", F.explode("left").alias("a"), "right").select("n", "a", F.explode("right").alias("b")).where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("together"))
    both = F.array(F.struct(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id")), F.struct(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id")))
    ranked = pairs.select(F.inline(both), "together")
    order = Window.partitionBy("sku_id").orderBy(F.desc("together"), "other_sku_id")
    ranked = ranked.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= most)
    return ranked.join(orders, "sku_id").select("sku_id", "pos", "other_sku_id", "together", (F.col("together") / F.col("orders")).alias("share"))


def price_history(decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """Every price of each SKU with the time it applied, and the units sold meanwhile.

    ``decoded`` are the envelopes of the catalogue, deletes included: a delete ends the current price, and any other
    change with a different price starts a new one. Lines are summed per SKU and second before they meet the
    few prices of their SKU, so a bestseller costs no more than others.
    """
    env = F.col("envelope")
    kind = J.type_of(env, "$.data")
    usable = F.col("ok") & (F.col("table") == "sku_info") & kind.startswith("OBJECT<") & (kind != "OBJECT<>")
    rows = decoded.where(usable).select(
        *_POSITION, J.integer(env, "$.data.id").alias("sku_id"), F.timestamp_seconds("ts").alias("at"), J.money(env, "$.data.price").alias("price"),
        F.col("type").eqNullSafe("delete").alias("deleted"),
    ).where("sku_id is not null and at is not null").distinct()

    own = Window.partitionBy("sku_id").orderBy(*_POSITION)
    before = F.lag(F.struct("deleted", "price")).over(own)
    rows = rows.withColumn("none", F.coalesce(before["deleted"], F.lit(True))).withColumn("old", before["price"])
    rows = rows.withColumn("starts", ~F.col("deleted") & (F.col("none") | ~F.col("price").eqNullSafe(F.col("old")))).where("starts or (deleted and not none)")
    prices = rows.withColumn("valid_to", F.lead("at").over(own)).where("starts").withColumn("version", F.row_number().over(own))
    prices = prices.select("sku_id", "version", "price", F.col("at").alias("valid_from"), "valid_to")

    sold = lines.groupBy("sku_id", "create_time").agg(F.sum("sku_num").alias("sku_num"))
    within = (F.col("create_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("create_time") < F.col("valid_to")))
    units = sold.join(prices.select("sku_id", "version", "valid_from", "valid_to"), "sku_id").where(within).groupBy("sku_id", "version").agg(F.sum("sku_num").alias("units"))
    return prices.join(units, ["sku_id", "version"], "left").fillna(0, ["units"])


def daily_funnel(decoded: DataFrame, wide: DataFrame) -> DataFrame:
    """Per day and SKU, how often it was shown in lists and opened, and what was ordered.

    Event logs with equal text count once. Views go by the day of the log, sales by that of the order.
    """
    body = F.col("body")
    entries = F.when(J.is_array(body, "$.displays"), F.try_variant_get(body, "$.displays", "array<variant>"))
    shown = F.transform(F.filter(entries, lambda x: J.string_value(x, "$.item_type") == "sku_id"), lambda x: J.integer(x, "$.item"))
    opened = F.when((F.col("page") == "good_detail") & (J.string_value(body, "$.page.item_type") == "sku_id"), J.integer(body, "$.page.item"))
    logs = L.valid_logs(decoded).where(F.col("kind") == L.EVENT).select("dt", F.unhex(F.sha2("payload", 256)).alias("text"), shown.alias("shown"), opened.alias("opened"))
    logs = logs.where("size(shown) > 0 or opened is not null").distinct()
    views = logs.select("dt", F.explode("shown").alias("sku_id"), F.lit(1).alias("shown"), F.lit(0).alias("opened"))
    views = views.union(logs.select("dt", F.col("opened").alias("sku_id"), F.lit(0), F.lit(1))).where("sku_id is not null")

    sold = wide.groupBy("dt", "sku_id", "order_id").agg(F.sum("sku_num").alias("units"), F.sum("final_detail_amount").alias("paid"))
    sold = sold.select("dt", "sku_id", F.lit(1).alias("orders"), "units", "paid")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("shown", "opened", "orders", "units")]
    paid = F.coalesce(F.sum("paid"), F.lit(0)).cast(AMOUNT).alias("paid")
    return views.unionByName(sold, allowMissingColumns=True).groupBy("dt", "sku_id").agg(*sums, paid)


def demand_forecast(known: DataFrame, lines: DataFrame, start: str, history_days: int = 56) -> DataFrame:
    """Units of each SKU expected in the seven days from ``start`` (a UTC date), beside those that were sold.

    The forecast rests on ``known``, the lines as they were known at that time. Most SKUs sell so rarely that a past
    week says little about the next. So each SKU's units of the last weeks are drawn towards the average of all SKUs,
    the more so the less SKUs differ beyond chance: by the share of their variance that independent sales would have.
    """
    day = T.day_from(F.col("create_time"), start)
    sold = known.withColumn("day", day).where(F.col("day").between(-history_days, -1)).groupBy("sku_id").agg(F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units"), F.min("day").alias("first"))
    mean, variance, first = sold.agg(F.avg("units"), F.variance("units"), F.min("first")).first()
    own = max(0.0, 1 - mean / variance) if variance else 0.0
    expected = (F.lit((1 - own) * (mean or 0.0)) + own * F.coalesce("units", F.lit(0))) * 7 / -(first or -1)

    later = F.coalesce(F.sum(F.when(F.col("day") >= 0, F.col("sku_num"))), F.lit(0)).alias("actual_units")
    found = lines.withColumn("day", day).where("day < 7").groupBy("sku_id").agg(F.min("day").alias("since"), later).where("since < 0")
    return found.join(sold.select("sku_id", "units"), "sku_id", "left").select("sku_id", expected.alias("forecast_units"), "actual_units")
