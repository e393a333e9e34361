"""Who the customers are: devices and accounts of one person, what led to an order, profiles and loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators import logs as L
from martflow.operators.components import connected
from martflow.operators.metrics import AMOUNT
from martflow.sources.storage import stored

SLOT_MS = 10 * 60 * 1000


def person_devices(decoded: DataFrame) -> DataFrame:
    """The person each device belongs to, named by the least of their devices, with how many devices and accounts they have.

    A device and an account seen in one log belong together, and so does all that is linked to them through
    others. Marked with a letter, devices and accounts stay apart, and a device sorts before any account.
    """
    uid = F.when(F.col("uid") != "", F.concat(F.lit("u"), "uid"))
    seen = stored(L.valid_logs(decoded).select(F.concat(F.lit("d"), "mid").alias("b"), uid.alias("a")).distinct())
    found = stored(connected(seen.where("a is not null")))
    sizes = found.groupBy("component").agg((F.count_if(F.col("node").startswith("d")) + 1).alias("devices"), F.count_if(F.col("node").startswith("u")).alias("accounts"))
    devices = seen.select(F.col("b").alias("node")).distinct().join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return devices.join(sizes, "component", "left").select(
        F.expr("substr(node, 2)").alias("mid"), F.expr("substr(component, 2)").alias("person"),
        F.coalesce("devices", F.lit(1)).cast("long").alias("devices"), F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
    )


def attribute_orders(orders: DataFrame, decoded: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """Each order with the device, channel and time of its buyer's last log before it, null where there is none.

    ``orders`` has ``id, user_id, create_time, final_total_amount``. Logs and orders of a user are put in order
    within slots of a few minutes only. Before them lies the last log of an earlier slot, found among one row per slot.
    So a user with a large share of all logs or orders is spread over many tasks.
    """
    user = F.col("uid").try_cast("bigint")
    log = F.struct("ts", (-F.col("msg_partition")).alias("partition"), (-F.col("msg_offset")).alias("offset"), "mid", "ch")
    seen = L.valid_logs(decoded).where(user.cast("string") == F.col("uid")).select(user.alias("user_id"), F.col("ts").alias("at"), log.alias("log"))
    order = F.struct("id", "create_time", "final_total_amount")
    placed = orders.select("user_id", F.unix_millis("create_time").alias("at"), order.alias("order"))
    moments = stored(seen.unionByName(placed, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at") / slot_ms)))

    slots = moments.groupBy("user_id", "slot").agg(F.max("log").alias("log"))
    earlier = F.max("log").over(Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.select("user_id", "slot", earlier.alias("earlier"))
    near = F.max("log").over(Window.partitionBy("user_id", "slot").orderBy("at"))
    found = moments.withColumn("near", near).where("order is not null").join(slots, ["user_id", "slot"]).withColumn("last", F.coalesce("near", "earlier"))
    return found.select("order.id", "user_id", "order.create_time", "order.final_total_amount", "last.mid", "last.ch", F.col("last.ts").alias("log_ts"))


def profiles(users: DataFrame, orders: DataFrame, lines: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per user who is known or has ordered: who they are, what they order and how often they use the app."""
    spent = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("final_total_amount").cast(AMOUNT).alias("ordered_amount"),
        F.min("create_date").alias("first_order_date"), F.max("create_date").alias("last_order_date"),
    )
    bought = lines.where("category3_id is not null").join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id")
    bought = bought.groupBy("user_id", "category3_id").agg(F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units"))
    top = bought.groupBy("user_id").agg((-F.max(F.struct("units", (-F.col("category3_id")).alias("id")))["id"]).alias("top_category3_id"))
    days = L.valid_logs(decoded).where("uid is not null").select("uid", "dt").distinct()
    days = days.groupBy("uid").agg(F.count("*").alias("active_days"), F.max("dt").alias("last_active_date"))

    known = users.select(F.col("id").alias("user_id"), "user_level", "age_group", "gender_name")
    found = known.join(spent, "user_id", "full").join(top, "user_id", "left").withColumn("uid", F.col("user_id").cast("string")).join(days, "uid", "left")
    return found.select(
        *known.columns, F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("ordered_amount", F.lit(0).cast(AMOUNT)).alias("ordered_amount"),
        "first_order_date", "last_order_date", "top_category3_id", F.coalesce("active_days", F.lit(0)).alias("active_days"), "last_active_date",
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """For the buyers who first ordered in a week (from Monday), how many order in each later week, and for how much.

    ``orders`` has ``user_id, create_date, final_total_amount, if_first_order``. They are summed per user and week first.
    """
    weekly = orders.groupBy("user_id", F.trunc("create_date", "week").alias("week")).agg(
        F.count("*").alias("orders"), F.sum("final_total_amount").alias("amount"), F.max(F.col("if_first_order") == "1").alias("first")
    )
    cohort = F.max(F.when(F.col("first"), F.col("week"))).over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    found = weekly.withColumn("cohort_week", cohort).groupBy("cohort_week", later).agg(
        F.count("*").alias("active"), F.sum("orders").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("amount")
    )
    buyers = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return found.withColumn("buyers", buyers).select("cohort_week", "weeks_later", "buyers", "active", "orders", "amount", (F.col("active") / F.col("buyers")).alias("rate"))
