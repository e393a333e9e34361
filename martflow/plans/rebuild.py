"""All warehouse tables rebuilt from the raw feeds and stored, so that reports need not read messages.

A rebuild writes a folder of its own and is announced when it is complete. Readers take the newest complete
one, so they never see half of it, and what they have open stays as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import timeparts as T
from martflow.operators import cdc, logs as L, metrics as M
from martflow.plans import logs, sales, settings as S, warehouse as W
from martflow.sources import storage
from martflow.streaming.outputs import Outputs, Table

_REBUILDS = {"rebuilds": Table("number long, version string")}

# Each table's job and, where it is stored by day, the date or time that gives the day.
TABLES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str | None]] = {
    "app_log_archive": (lambda spark, base_dir: L.archive_rows(logs.stored_logs(spark, base_dir)), "dt"),
    "daily_active_devices": (lambda spark, base_dir: L.daily_devices(logs.stored_logs(spark, base_dir)), "dt"),
    "province_dimension": (W.province_dimension, None),
    "user_dimension": (W.user_dimension, None),
    "trademark_dimension": (W.trademark_dimension, None),
    "category3_dimension": (W.category3_dimension, None),
    "spu_dimension": (W.spu_dimension, None),
    "sku_dimension": (W.sku_dimension, None),
    "buyer_status": (W.buyer_status, None),
    "order_header_facts": (W.order_header_facts, "create_date"),
    "order_line_facts": (W.order_line_facts, "create_time"),
    "order_wide_facts": (W.order_wide_facts, "dt"),
}
REJECTS = {
    "log_rejects": lambda spark, base_dir: L.reject_rows(logs.stored_logs(spark, base_dir)),
    "change_rejects": W.change_rejects,
    "user_rejects": W.user_rejects,
    "order_header_rejects": W.order_header_rejects,
    "order_line_rejects": W.order_line_rejects,
}
PAID = {"order_header_facts": "final_total_amount", "order_wide_facts": "final_detail_amount"}


def rebuild(spark: SparkSession, base_dir: str, folder: str, span: tuple[str, str] = S.REPORT_SPAN) -> None:
    """Write all tables, the routed changes (``ods/topic=ods_<table>``), what was rejected and the daily summary."""
    version = uuid.uuid4().hex
    root = f"{folder}/{version}"
    topics = cdc.topic_rows(W.routed_changes(spark, base_dir), ["source", "msg_partition", "msg_offset", "pos"])
    cdc.write_ods(topics, f"{root}/ods")  # they are read from a folder per table, so few files arise without a shuffle
    for name, (job, day) in TABLES.items():
        rows = job(spark, base_dir)
        if day is None:
            rows.write.parquet(f"{root}/{name}")
        else:
            part = T.date_of_timestamp(F.col(day)) if day.endswith("_time") else F.col(day)
            rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/{name}")
    for name, job in REJECTS.items():
        job(spark, base_dir).write.parquet(f"{root}/{name}")
    devices, wide = (spark.read.parquet(f"{root}/{name}") for name in ("daily_active_devices", "order_wide_facts"))
    sales.summary(devices, wide, span).write.parquet(f"{root}/daily_summary")
    done = Outputs(spark, folder, _REBUILDS)
    number = done.batches()
    with done.batch(number) as batch:
        batch.add("rebuilds", spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version")))


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest complete rebuild; tables kept by day have that day as ``part``."""
    newest = Outputs(spark, folder, _REBUILDS).read("rebuilds").orderBy(F.desc("number")).first()
    return spark.read.parquet(f"{folder}/{newest.version}/{name}")


def parts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored parts of all tables (a day, or ``all``), with their rows and, for orders, their paid amount."""
    found = None
    for name, (_, day) in TABLES.items():
        rows = stored(spark, folder, name)
        amount = F.lit(None).cast(M.AMOUNT) if name not in PAID else M.amount_sum(PAID[name])
        part = F.lit("all") if day is None else F.date_format("part", "yyyy-MM-dd")
        own = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n_rows"), amount.alias("amount")).select(F.lit(name).alias("table_name"), "part", "n_rows", "amount")
        found = own if found is None else found.union(own)
    return found


def warehouse_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the warehouse in a new folder and report its parts."""
    folder = f"{storage.shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
    rebuild(spark, base_dir, folder)
    return parts(spark, folder)
