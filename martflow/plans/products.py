"""Analyses of SKUs over the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import products as P
from martflow.plans import logs, settings as S, warehouse as W
from martflow.sources import tables


def sku_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each SKU, the ten others most often bought in the same order."""
    return P.bought_together(W.order_lines(spark, base_dir))


def sku_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price a SKU has had, with the time it applied and the units sold meanwhile."""
    return P.price_history(W.decoded_feed(spark, base_dir, tables.CATALOGUE_FEED), W.order_lines(spark, base_dir))


def sku_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and SKU, how often it was shown, opened and bought."""
    return P.daily_funnel(logs.decoded_logs(spark, base_dir), W.wide_table(spark, base_dir))


def sku_demand_forecast(spark: SparkSession, base_dir: str, start: str = S.FORECAST_START) -> DataFrame:
    """Each SKU's expected units in the week from ``start``, by what was known then, beside the units sold."""
    return P.demand_forecast(W.order_lines(spark, base_dir, start), W.order_lines(spark, base_dir), start)
