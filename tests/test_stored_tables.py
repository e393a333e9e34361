"""Stored days, routed folders and derived tables, on rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators import cdc, orders as O
from martflow.plans import sales, warehouse
from martflow.sources import storage, tables
from martflow.streaming import orders as live


def test_only_days_present_are_replaced(spark, tmp_path):
    folder = str(tmp_path / "wide")
    for rows in ([(1, date(2025, 11, 1)), (2, date(2025, 11, 2))], [(3, date(2025, 11, 2))]):
        O.write_order_wide(spark.createDataFrame(rows, "order_detail_id long, dt date"), folder)
    assert sorted(r.order_detail_id for r in spark.read.parquet(folder).collect()) == [1, 3]


def test_router_output_lies_in_a_folder_per_topic(spark, tmp_path):
    rows = [("trade_binlog", 0, 1, "ods_order_info", "{}"), ("trade_binlog", 0, 2, "ods_user_info", "{}")]
    cdc.write_ods(spark.createDataFrame(rows, "source string, msg_partition int, msg_offset long, topic string, data_json string"), str(tmp_path))
    assert [r.msg_offset for r in spark.read.parquet(str(tmp_path / "topic=ods_user_info")).collect()] == [2]


def test_derived_tables_follow_their_input(spark, tmp_path):
    path = tables.table_path(str(tmp_path), "numbers")
    spark.range(3).write.parquet(path)
    built = []

    def build():
        built.append(1)
        return spark.read.parquet(path).withColumn("odd", F.col("id") % 2)

    def total() -> int:
        return storage.derived(spark, str(tmp_path), "test_sums", ["numbers"], build, ["odd"]).agg(F.sum("id")).first()[0]

    assert (total(), total(), len(built)) == (3, 3, 1)
    spark.range(10, 11).write.mode("append").parquet(path)
    assert (total(), len(built)) == (13, 2)


def test_reports_read_a_kept_wide_table(spark, tmp_path):
    schema = spark.createDataFrame([], live.WIDE_SCHEMA).schema
    known = [(1, 7, "贵州", 2, "1.50", 1), (2, 7, "贵州", 1, "2.25", 1), (3, 8, None, None, None, 2)]
    rows = [
        tuple(
            {"order_detail_id": i, "order_id": o, "province_name": p, "sku_num": n, "final_detail_amount": a and Decimal(a), "dt": date(2025, 11, d), "create_time": datetime(2025, 11, d, 5)}.get(f.name)
            for f in schema
        )
        for i, o, p, n, a, d in known
    ]
    O.write_order_wide(spark.createDataFrame(rows, schema), str(tmp_path))
    spark.conf.set("martflow.order_wide", str(tmp_path))
    try:
        found = {(r.dt.day, r.province_name): (r.units, r.orders, r.amount) for r in sales.sales_by_province(spark, "unused").collect()}
        hours = {(r.dt.day, r.hr): r.order_amount for r in sales.order_amount_hourly(spark, "unused").collect()}
        one_day = warehouse.wide_table(spark, "unused").where("dt = date'2025-11-02'")
        assert len(one_day.select("_metadata.file_path").distinct().collect()) == 1
    finally:
        spark.conf.unset("martflow.order_wide")
    assert found[1, "贵州"] == (3, 1, Decimal("3.75")) and found[2, None][1] == 1
    assert hours[1, "05"] == Decimal("3.75")
