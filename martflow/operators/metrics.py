"""Dashboard metrics: daily and hourly counts and amounts, day-over-day views.

Reports that promise a row for "every date of the span" take the span as
``(first, last)`` ISO dates; dates outside the span appear when they have data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOURS = [f"{h:02d}" for h in range(24)]
AMOUNT = "decimal(26,2)"


def date_span(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per calendar date from ``first`` to ``last`` inclusive, column ``dt``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("dt")
    )


def hour_grid(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Every (dt, hr) pair of the span: 24 rows per date."""
    hours = F.explode(F.array(*[F.lit(h) for h in HOURS]))
    return date_span(spark, first, last).select("dt", hours.alias("hr"))


def fill_span(daily: DataFrame, span: tuple[str, str], zeros: dict[str, Column]) -> DataFrame:
    """Add the span's missing dates to a per-``dt`` result, with the given zero values."""
    dates = date_span(daily.sparkSession, *span)
    joined = dates.join(daily, "dt", "full_outer")
    return joined.select("dt", *[F.coalesce(F.col(c), z).alias(c) for c, z in zeros.items()])


def count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Row count per key; NULL key values form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def dau_daily_total(devices: DataFrame, span: tuple[str, str]) -> DataFrame:
    return fill_span(count_by(devices, ["dt"], "dau"), span, {"dau": F.lit(0).cast("bigint")})


def dau_hourly(devices: DataFrame) -> DataFrame:
    return count_by(devices, ["dt", "hr"], "dau")


def hour_vs_yesterday(hourly: DataFrame, value: str, span: tuple[str, str], zero: Column) -> DataFrame:
    """For each span date, all 24 hours with the value that day and the day before."""
    grid = hour_grid(hourly.sparkSession, *span)
    today = hourly.select("dt", "hr", F.col(value).alias("today"))
    yesterday = hourly.select(F.date_add("dt", 1).alias("dt"), "hr", F.col(value).alias("yesterday"))
    return (
        grid.join(today, ["dt", "hr"], "left")
        .join(yesterday, ["dt", "hr"], "left")
        .select(
            "dt",
            "hr",
            F.coalesce("today", zero).alias("today"),
            F.coalesce("yesterday", zero).alias("yesterday"),
        )
    )


def new_devices_daily(devices: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Devices whose first active date is ``dt``; the map-side min keeps hot devices cheap."""
    first_seen = devices.groupBy("mid").agg(F.min("dt").alias("dt"))
    return fill_span(count_by(first_seen, ["dt"], "new_mid"), span, {"new_mid": F.lit(0).cast("bigint")})


def next_day_retention(devices: DataFrame) -> DataFrame:
    """Share of each day's devices active again on the next day."""
    day = devices.select("dt", "mid")
    next_day = devices.select(F.date_sub("dt", 1).alias("dt"), "mid", F.lit(True).alias("_back"))
    flagged = day.join(next_day, ["dt", "mid"], "left")
    return (
        flagged.groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count("_back").alias("retained"),
        )
        .select("dt", "active", "retained", (F.col("retained") / F.col("active")).cast("double").alias("rate"))
    )


def late_device_rows(devices_with_position: DataFrame, hours: int = 24) -> DataFrame:
    """Device-day rows whose chosen start log reached the broker more than ``hours`` after ``ts``."""
    received_ms = F.unix_millis(F.col("received_at"))
    delay = received_ms - F.col("ts")
    return devices_with_position.where(delay > F.lit(hours * 3_600_000)).select(
        "dt",
        "mid",
        "ts",
        "received_at",
        F.floor(delay / F.lit(3_600_000)).cast("bigint").alias("delay_hours"),
    )


def approx_distinct_by(df: DataFrame, keys: list[str], target: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per key: repeated values never raise the estimate."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(target, rsd).cast("bigint").alias(name))


def amount_sum(col: str = "final_detail_amount") -> Column:
    """Exact decimal sum, NULLs ignored, 0 when nothing is summed."""
    return F.coalesce(F.sum(F.col(col).cast(AMOUNT)), F.lit(0).cast(AMOUNT)).cast(AMOUNT)


def amount_by_hour(wide: DataFrame, time_col: str = "create_time") -> DataFrame:
    """Paid amount per ``dt`` and two-digit UTC hour of ``time_col``."""
    from martflow.functions import timeparts as T

    return wide.groupBy("dt", T.hour_of_timestamp(F.col(time_col)).alias("hr")).agg(
        amount_sum().alias("order_amount")
    )


def sliding_counts(headers: DataFrame, time_col: str, length: str, slide: str) -> DataFrame:
    """Orders and paid totals per sliding window ``[start, start + length)``, starts aligned to
    multiples of ``slide`` since the epoch; each order lands in ``length / slide`` windows."""
    windows = headers.groupBy(F.window(F.col(time_col), length, slide).alias("w")).agg(
        F.count_distinct("id").alias("orders"),
        amount_sum("final_total_amount").alias("amount"),
    )
    return windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "amount"
    )
