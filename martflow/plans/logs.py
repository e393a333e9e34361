"""Batch jobs over the app-log table: archive, rejects and device activity reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import logs as L
from martflow.operators import metrics as M
from martflow.operators import sessions
from martflow.plans import settings as S
from martflow.sources import storage, tables
from martflow.streaming import logs as live


def decoded_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.decode_logs(tables.read_messages(spark, base_dir, tables.APP_LOGS))


def stored_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded log lines, one per broker position, parsed and stored once for all tables that are made of them."""

    def build() -> DataFrame:
        return L.decode_logs(storage.distinct_messages(spark, base_dir, tables.APP_LOGS)).drop("body")

    return storage.derived(spark, base_dir, "logs", [tables.APP_LOGS], build, ["kind"])


def app_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid log lines, one per broker position, classified as start or event logs."""
    messages = storage.distinct_messages(spark, base_dir, tables.APP_LOGS)
    return L.archive_rows(L.decode_logs(messages))


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot be decoded, with the reason, so nothing is lost silently."""
    messages = storage.distinct_messages(spark, base_dir, tables.APP_LOGS)
    return L.reject_rows(L.decode_logs(messages))


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (dt, mid): the device's first start log of that UTC day."""
    return L.daily_devices(decoded_logs(spark, base_dir))


def dau_daily_total(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    return M.dau_daily_total(L.device_days(decoded_logs(spark, base_dir)), span)


def dau_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dau_hourly(L.device_days(decoded_logs(spark, base_dir)))


def dau_hour_vs_yesterday(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    return M.hour_vs_yesterday(dau_hourly(spark, base_dir), "dau", span, F.lit(0).cast("bigint"))


def new_devices_daily(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    return M.new_devices_daily(L.device_days(decoded_logs(spark, base_dir)), span)


def dau_by_channel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.count_by(daily_active_devices(spark, base_dir), ["dt", "ch"], "dau")


def dau_by_version_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.count_by(daily_active_devices(spark, base_dir), ["dt", "vc"], "dau")


def dau_by_area_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.count_by(daily_active_devices(spark, base_dir), ["dt", "ar"], "dau")


def device_next_day_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.next_day_retention(L.device_days(decoded_logs(spark, base_dir)))


def late_dau_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device-day rows whose first start log arrived more than a day after it was logged."""
    return M.late_device_rows(L.daily_devices(decoded_logs(spark, base_dir), with_position=True))


def approx_dau_daily(spark: SparkSession, base_dir: str, span: tuple[str, str] = S.REPORT_SPAN) -> DataFrame:
    """Approximate DAU per date straight from start logs, without a dedup shuffle."""
    starts = L.start_logs(decoded_logs(spark, base_dir))
    est = M.approx_distinct_by(starts, ["dt"], "mid", "dau_est")
    return M.fill_span(est, span, {"dau_est": F.lit(0).cast("bigint")})


def approx_dau_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct devices with any start log in each UTC hour."""
    starts = L.start_logs(decoded_logs(spark, base_dir))
    return M.approx_distinct_by(starts, ["dt", "hr"], "mid", "devices_est")


def approx_heavy_devices(spark: SparkSession, base_dir: str, share: float = 0.0075) -> DataFrame:
    """Devices sending at least ``share`` of all valid messages, with their message counts.

    Messages are deduplicated on their broker position over a three-column
    projection (cheap to shuffle), counted per device with a map-side combine,
    and compared with the grand total through a scalar subquery.
    """
    positions = (
        L.valid_logs(decoded_logs(spark, base_dir))
        .select("msg_partition", "msg_offset", "mid")
        .dropDuplicates(["msg_partition", "msg_offset"])
    )
    per_device = positions.groupBy("mid").agg(F.count(F.lit(1)).alias("lines_est"))
    total = per_device.agg(F.sum("lines_est")).scalar()
    return per_device.where(F.col("lines_est") >= total * F.lit(share)).select("mid", "lines_est")


def app_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's logs in sessions that end at pauses of over 30 minutes."""
    return sessions.app_sessions(decoded_logs(spark, base_dir))


def dau_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log table loaded one arrival day at a time into a new device table, with the days each load restated."""
    folder = f"{storage.shared_folder(spark)}/devices-{uuid.uuid4().hex}"
    return live.load_devices(tables.read_messages(spark, base_dir, tables.APP_LOGS), folder)
