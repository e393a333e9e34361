"""Where jobs keep tables that they derive: folders every executor can read.

``derived`` writes a table once and lets all later jobs of the session read it, as long as
the files it came from stay the same.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.sources import tables

_STORED: dict[tuple, tuple[StructType, str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a session on a single machine gets a temporary folder; on a cluster
    that is an error, as executors do not see each other's disks.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir")
    if not folder:
        if not conf.get("spark.master", "").startswith("local") or "cluster" in conf.get("spark.master"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="martflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet and read back, so that later jobs neither repeat its work nor
    depend on an executor that may be lost."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One message per broker position, where files that landed twice hold copies.

    Only positions are shuffled, to find those that occur repeatedly. They are stored, so that Spark knows how many
    there are: it sends a few to all tasks, and the payloads stay where they are read.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    position = ["msg_partition", "msg_offset"]
    rows = tables.read_messages(spark, base_dir, name)
    found = rows.select(*position, place.alias("kept")).groupBy(*position).agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    marked = rows.select("*", place.alias("place")).join(stored(found.where("n > 1").drop("n")), position, "left")
    return marked.where(F.col("kept").isNull() | (F.col("place") == F.col("kept"))).select(*rows.columns)


def _state_of(spark: SparkSession, base_dir: str, inputs: list[str]) -> int | None:
    """A hash of the names, sizes and times of the input files; their content is not read."""
    files = spark.read.format("binaryFile").load([tables.table_path(base_dir, name) for name in inputs])
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def derived(spark: SparkSession, base_dir: str, name: str, inputs: list[str], build: Callable[[], DataFrame], by: list[str]) -> DataFrame:
    """The table ``name`` that ``build`` makes of ``inputs``, stored in partitions of ``by``.

    It is built when a job first asks for it, and again once an input file has changed.
    """
    key = (spark.sparkContext.applicationId, base_dir, name, _state_of(spark, base_dir, inputs))
    if key not in _STORED:
        table, folder = build(), f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        table.write.partitionBy(*by).parquet(folder)
        _STORED[key] = table.schema, folder
    schema, folder = _STORED[key]
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
