"""A copy of the source databases as they stand now, kept by applying their change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.sources import tables
from martflow.streaming.outputs import Outputs, Table, one_each

# Other tables have their key in `id`.
KEYS = {"base_trademark": "tm_id"}

_KEY = ["source_table", "database_name", "table_name", "row_id"]
_COPY = {
    "rows": Table(
        "source_table string, database_name string, table_name string, row_id long, msg_partition int, msg_offset long, pos int, data_json string",
        one_each(F.max, *_KEY), "source_table",
    )
}


def row_changes(decoded: DataFrame, source: str) -> DataFrame:
    """Every row that the envelopes of a feed set or delete; a deleted row has no ``data_json``.

    Changes without a database, table or whole-number key are left out.
    """
    env, position = F.col("envelope"), ["msg_partition", "msg_offset"]
    named = [J.string_value(env, "$.database").alias("database_name"), F.col("table").alias("table_name")]
    if source == tables.CANAL_FEED:
        rows = decoded.where(F.col("ok") & F.col("type").isin("INSERT", "UPDATE", "DELETE") & J.is_array(env, "$.data"))
        rows = rows.select(*position, *named, (F.col("type") == "DELETE").alias("deleted"), F.posexplode(F.try_variant_get(env, "$.data", "array<variant>")).alias("pos", "data"))
    else:
        rows = decoded.where(F.col("ok") & J.is_object(env, "$.data"))
        rows = rows.select(*position, *named, F.col("type").eqNullSafe("delete").alias("deleted"), F.lit(0).alias("pos"), J.field(env, "$.data").alias("data"))
    row_id = J.integer(F.col("data"), "$.id")
    for table, key in KEYS.items():
        row_id = F.when(F.col("table_name") == table, J.integer(F.col("data"), f"$.{key}")).otherwise(row_id)
    rows = rows.withColumn("row_id", row_id).where("database_name is not null and row_id is not null")
    return rows.select(
        F.concat_ws(".", "database_name", "table_name").alias("source_table"), "database_name", "table_name", "row_id", *position, "pos",
        F.when(~F.col("deleted"), J.to_text(F.col("data"))).alias("data_json"),
    )


def mirror(changes: DataFrame, folder: str, checkpoint: str) -> Outputs:
    """Apply a stream of ``row_changes`` to the copy in ``folder``, which has a folder for each source table.

    A micro-batch writes only the rows that it changes. The last change by position counts, in whatever order
    they arrive, so repeated messages change nothing and a deleted row stays known as such.
    """
    kept = Outputs(changes.sparkSession, folder, _COPY)
    kept.follow(changes, lambda rows, batch: batch.add("rows", rows), checkpoint)
    return kept


def current_rows(spark: SparkSession, folder: str, source_tables: list[str] | None = None) -> DataFrame:
    """The rows of the copy as JSON text, of all or only these tables (``database.table``)."""
    rows = Outputs(spark, folder, _COPY).read("rows", source_tables)
    return rows.where("data_json is not null").select("database_name", "table_name", "row_id", "data_json")
