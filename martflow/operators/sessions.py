"""Sessions of app use: runs of a device's logs with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators import logs as L

PAUSE_MS = 30 * 60 * 1000


def app_sessions(decoded: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per session of each device; a session ends where the next log is more than ``pause_ms`` later.

    Lines with equal text count once. A device's logs are first summed up per slot of the length of a pause: two logs
    of one slot are never farther apart than that, so only slots need to be put in order. A device that sends a
    large share of all lines has no more slots than others, and its logs are summed before they meet.
    """
    text = F.unhex(F.sha2("payload", 256)).alias("text")
    slot = F.floor(F.col("ts") / pause_ms).alias("slot")
    lines = L.valid_logs(decoded).select("mid", "ts", slot, (F.col("kind") == L.START).alias("start"), "page", text).distinct()
    viewed = ~F.col("start") & F.col("page").isNotNull()
    slots = lines.groupBy("mid", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if("start").alias("starts"), F.count_if(viewed).alias("page_views"),
        F.collect_set(F.when(viewed, F.col("page"))).alias("pages"),
        F.min(F.when(viewed, F.struct("ts", "page"))).alias("entry"), F.min(F.when(viewed, F.struct(-F.col("ts"), "page"))).alias("exit"),
    )
    own = Window.partitionBy("mid").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(own) > pause_ms, F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(own))
    found = numbered.groupBy("mid", "session").agg(
        F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("starts").alias("starts"), F.sum("page_views").alias("page_views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("long").alias("pages"), F.min("entry").alias("entry"), F.min("exit").alias("exit"),
    )
    return found.select("mid", "start_ts", "end_ts", "starts", "page_views", "pages", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"))
