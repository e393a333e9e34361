"""Jobs about customers, over app logs and the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import customers as C
from martflow.plans import logs, warehouse as W


def person_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person each device belongs to, by the accounts that were used on it."""
    return C.person_devices(logs.decoded_logs(spark, base_dir))


def order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the device and channel of its buyer's last app activity before it."""
    return C.attribute_orders(W.flagged_orders(spark, base_dir), logs.decoded_logs(spark, base_dir))


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user: who they are, how often they use the app, and what and how much they order."""
    orders, lines = W.flagged_orders(spark, base_dir), W.order_line_facts(spark, base_dir)
    return C.profiles(W.user_dimension(spark, base_dir), orders, lines, logs.decoded_logs(spark, base_dir))


def buyer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week of first order, how many buyers order again in each later week and what they spend."""
    return C.cohorts(W.flagged_orders(spark, base_dir))
