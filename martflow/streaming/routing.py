"""Change feeds routed to one folder per source table, with undecodable messages beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import timeparts as T
from martflow.operators import cdc
from martflow.sources import tables
from martflow.streaming.outputs import Batch, Outputs, Table

_POSITION = ["source", "msg_partition", "msg_offset"]
_TOPICS = {
    "topics": Table("source string, msg_partition int, msg_offset long, pos int, data_json string, topic string", by="topic"),
    "rejects": Table("source string, msg_partition int, msg_offset long, payload string, arrived date", by="arrived"),
}


def topic_outputs(spark: SparkSession, folder: str) -> Outputs:
    """What ``route_changes`` keeps: ``topics`` (folders ``ods_<table>``) and ``rejects`` by day of arrival."""
    return Outputs(spark, folder, _TOPICS)


def route_changes(messages: DataFrame, source: str, folder: str, checkpoint: str) -> Outputs:
    """Write each changed row of one feed to the folder of its table, each broker position once.

    Copies of a message go to the same topic, or to the rejects of the same day. So a micro-batch looks for earlier copies
    only there and within its own range of offsets.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        first, last = rows.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        decoded = cdc.decode_envelopes(rows, source)
        route = cdc.canal_changes if source == tables.CANAL_FEED else cdc.maxwell_changes
        rejected = decoded.where(~F.col("ok")).withColumn("arrived", T.date_of_timestamp(F.col("received_at")))
        for name, found in {"topics": cdc.ods_rows(route(decoded), with_pos=True), "rejects": rejected.dropDuplicates(_POSITION)}.items():
            parts = [r[0] for r in found.select(_TOPICS[name].by).distinct().collect()]
            known = batch.known(name, parts).where(F.col("msg_offset").between(first, last)).select(*_POSITION)
            batch.add(name, found.join(known, _POSITION, "left_anti"))

    kept = topic_outputs(messages.sparkSession, folder)
    kept.follow(messages, step, checkpoint)
    return kept
