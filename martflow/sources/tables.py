"""Declared schemas and readers for the warehouse's raw inputs.

Every message table (``app_log_lines``, ``trade_binlog``, ``canal_binlog``,
``catalogue_binlog``) has the shape of a broker record: partition, offset,
arrival time and the payload text.  Schemas are declared rather than inferred,
so a scan never samples files and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType(), False),
        StructField("msg_offset", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("payload", StringType(), False),
    ]
)

FILM_DOC_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType(), True),
        StructField("score", FloatType(), True),
        StructField(
            "actors",
            ArrayType(StructType([StructField("id", LongType()), StructField("name", StringType())])),
            True,
        ),
        StructField("indexed_at", TimestampType(), False),
    ]
)

APP_LOGS = "app_log_lines"
TRADE_FEED = "trade_binlog"
CANAL_FEED = "canal_binlog"
CATALOGUE_FEED = "catalogue_binlog"
FILM_DOCS = "film_docs"

MAXWELL_FEEDS = (TRADE_FEED, CATALOGUE_FEED)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a warehouse input folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one message table with the declared broker-record schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base_dir, name))


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of message files, oldest file first.

    The folder stands in for a broker topic: each file is one landed slice of
    messages.  ``maxFilesPerTrigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_film_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(FILM_DOC_SCHEMA).parquet(table_path(base_dir, FILM_DOCS))
