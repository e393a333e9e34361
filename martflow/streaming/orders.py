"""Streaming order jobs over routed changes of the shop databases.

* ``keep_dimensions``: provinces, users, SKUs and what SKUs belong to, as tables that grow by what changes.
* ``fan_out_headers``: each order's buyer status, document and published header.
* ``publish_lines``: each order line once, with what was known of its SKU when it arrived.
* ``join_orders``: the wide order-line table with the payment split, and paid amounts per hour.
* ``allocate_payments``: the payment split alone, for pairs that another job has joined.

They keep what they must remember as tables on disk, see ``streaming.outputs``. Nothing expires there but the running
sums of the last, so an order joins its lines however late either comes. Rows lie by day, and a micro-batch reads
only the days that its own rows fall on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import timeparts as T
from martflow.operators import cdc, dimensions as D, metrics as M, orders as O
from martflow.streaming.outputs import Batch, Outputs, Table, one_each

POSITION = "msg_partition int, msg_offset long, pos int"
ARRIVAL = f"received_at timestamp, {POSITION}"


def routed_changes(maxwell: list[DataFrame], canal: list[DataFrame]) -> DataFrame:
    """Routed change rows of several decoded feeds (Maxwell and Canal rules), as one stream."""
    parts = [cdc.maxwell_changes(d) for d in maxwell] + [cdc.canal_changes(d) for d in canal]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _columns(schema: str) -> list[str]:
    """The names in a list of columns without nested types."""
    return [column.split()[0] for column in schema.replace("(16,2)", "").split(",")]


# ---- dimensions -----------------------------------------------------------------------

# SKUs copy the names of their parents as of each SKU change, so these tables keep their whole, small history.
_HISTORIES = {
    "sku": Table(
        f"id long, {ARRIVAL}, ts long, spu_id long, price decimal(16,2), sku_name string, tm_id long, category3_id long, create_time timestamp",
        DataFrame.distinct,
    ),
    "parent": Table(f"parent string, key long, {ARRIVAL}, ts long, name string", DataFrame.distinct),
}
_DIMENSIONS = _HISTORIES | {
    "province": Table(f"id long, {POSITION}, name string, area_code string, iso_code string", one_each(F.max, "id")),
    "user": Table(f"id long, {POSITION}, user_level string, birthday date, gender string", one_each(F.max, "id")),
}


def _add_skus(changes: DataFrame, batch: Batch) -> None:
    batch.add("sku", D.sku_rows(changes))
    batch.add("parent", D.parent_rows(changes))


def keep_dimensions(changes: DataFrame, folder: str, checkpoint: str) -> Dimensions:
    """Keep the dimensions current. A micro-batch writes the rows that it changes, however many there are."""

    def step(rows: DataFrame, batch: Batch) -> None:
        _add_skus(rows, batch)
        batch.add("province", D.province_rows(rows))
        batch.add("user", D.valid_users(rows))

    names = ["base_province", "user_info", "sku_info", *[p[0] for p in D.PARENTS]]
    kept = Dimensions(changes.sparkSession, folder)
    kept.tables.follow(changes.where(F.col("table").isin(names)), step, checkpoint)
    return kept


class Dimensions:
    """The dimensions as they stand each time they are asked for."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = Outputs(spark, folder, _DIMENSIONS)

    def province(self) -> DataFrame:
        return self.tables.read("province").drop(*_columns(POSITION))

    def user(self, as_of: str) -> DataFrame:
        return D.with_age_and_gender(self.tables.read("user"), as_of)

    def sku(self) -> DataFrame:
        return D.sku_of_rows(self.tables.read("sku"), self.tables.read("parent"))

    def parent(self, table: str) -> DataFrame:
        """Brands, leaf categories or SPUs (``table`` as in the feed): ``id`` and ``name``."""
        rows = self.tables.read("parent").where(F.col("parent") == table)
        return cdc.latest_per_key(rows.withColumnRenamed("key", "id"), "id", ["name"])


# ---- order headers --------------------------------------------------------------------

_BUYERS = Table("user_id long, create_time timestamp, id long", one_each(F.min, "user_id"))
_PUBLISHED = (
    f"id long, {POSITION}, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), benefit_reduce_amount decimal(16,2), "
    "original_total_amount decimal(16,2), feight_fee decimal(16,2), expire_time timestamp, create_time timestamp, operate_time timestamp, create_date date, "
    "create_hour string, province_name string, province_area_code string, province_iso_code string, user_age_group string, user_gender string"
)
_HEADERS = {
    "buyers": _BUYERS,
    "documents": Table(f"id long, {POSITION}, user_id long, order_status string, create_date date, doc string", one_each(F.max, "id"), "create_date"),
    "published": Table(_PUBLISHED),
    "rejects": Table(f"{ARRIVAL}, source string, data_json string", DataFrame.distinct),
}


def header_outputs(spark: SparkSession, folder: str) -> Outputs:
    """What ``fan_out_headers`` keeps: ``buyers``, ``documents``, ``published`` and ``rejects``."""
    return Outputs(spark, folder, _HEADERS)


def fan_out_headers(changes: DataFrame, dimensions: Dimensions, folder: str, checkpoint: str, as_of: str) -> Outputs:
    """Write every order header to three places that stay in step, and unusable ones to a fourth.

    ``buyers`` has each user's first order; an older order that arrives later takes its place. ``documents`` has one
    document for each order, from its latest change, under the day it was created; an order that moves to another
    day leaves nothing behind, so a day's documents are those left after the merge. ``published`` gets the latest
    state of each order in a micro-batch, with the province and user attributes of that moment.
    An order is taken to keep its user and creation time where buyers are concerned.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        headers = O.header_rows(rows)
        valid = headers.where("valid")
        position, values = _columns(POSITION), O.HEADER_VALUES
        latest = one_each(F.max, "id")(valid.select("id", *position, *values))
        enriched = O.enrich_headers(latest, dimensions.province(), dimensions.user(as_of))
        created = F.col("create_time")
        published = batch.add("published", enriched.withColumns({"create_date": T.date_of_timestamp(created), "create_hour": T.hour_of_timestamp(created)}))
        batch.add("documents", published.withColumn("doc", O.document([c for c in published.columns if c not in position])))
        batch.add("buyers", valid)
        broken = headers.where(~F.coalesce("valid", F.lit(False))).select(*position)
        batch.add("rejects", rows.join(broken, position, "left_semi").where(F.col("table") == "order_info").withColumn("data_json", J.to_text(F.col("data"))))

    kept = header_outputs(changes.sparkSession, folder)
    kept.follow(changes.where(F.col("table") == "order_info"), step, checkpoint)
    return kept


def with_first_order_flag(orders: DataFrame, buyers: DataFrame, id_col: str = "id") -> DataFrame:
    """The orders with ``if_first_order`` as the buyer table has it now."""
    return O.flag_first_orders(orders, buyers.select("user_id", F.col("id").alias("first_order_id")), id_col)


# ---- order lines ----------------------------------------------------------------------

_LINE_VALUES = "order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, create_time timestamp, dt date"
_SKU_VALUES = "spu_id long, tm_id long, category3_id long, spu_name string, tm_name string, category3_name string"
_LINES = _HISTORIES | {
    "lines": Table(f"id long, {ARRIVAL}, {_LINE_VALUES}, {_SKU_VALUES}", one_each(F.min, "id"), "dt"),
    "rejects": Table(f"{ARRIVAL}, source string, data_json string", DataFrame.distinct),
}


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.where("valid").withColumn("dt", T.date_of_timestamp(F.col("create_time")))


def _days(rows: list[DataFrame], around_seconds: int = 0) -> list:
    """The days on which rows were created, and those that begin or end within some seconds of them."""
    around = F.make_dt_interval(secs=F.lit(around_seconds))
    days = F.explode(F.array(*[T.date_of_timestamp(t) for t in (F.col("create_time") - around, F.col("create_time") + around)]))
    times = rows[0].select("create_time")
    for more in rows[1:]:
        times = times.union(more.select("create_time"))
    return [r[0] for r in times.select(days).distinct().collect()]


def publish_lines(changes: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Publish each valid order line once, as it first arrived, with the SKU attributes known at that time.

    ``changes`` holds order lines and the catalogue. The catalogue may run ahead of the lines but not lag behind
    them: a line sees the SKU and parent changes that were received no later than itself, so the result does not
    depend on where the stream is cut into micro-batches.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        _add_skus(rows, batch)
        every = O.line_rows(rows)
        lines = _with_day(every)
        fresh = one_each(F.min, "id")(lines.select("id", *_columns(ARRIVAL), *_columns(_LINE_VALUES)))
        fresh = fresh.join(batch.known("lines", _days([lines])).select("id"), "id", "left_anti")
        batch.add("lines", D.skus_known_at(fresh, batch.so_far("sku"), batch.so_far("parent")))
        position = _columns(POSITION)
        broken = every.where(~F.coalesce("valid", F.lit(False))).select(*position)
        batch.add("rejects", rows.join(broken, position, "left_semi").where(F.col("table") == "order_detail").withColumn("data_json", J.to_text(F.col("data"))))

    kept = Outputs(changes.sparkSession, folder, _LINES)
    kept.follow(changes.where(F.col("table").isin("order_detail", "sku_info", *[p[0] for p in D.PARENTS])), step, checkpoint)
    return kept.read("lines").select("id", *[c for c in _columns(_LINE_VALUES) if c != "dt"], *_columns(_SKU_VALUES))


# ---- wide order lines -----------------------------------------------------------------

WIDE_SCHEMA = (
    "order_detail_id long, order_id long, order_status string, create_time timestamp, user_id long, "
    "sku_id long, sku_price decimal(16,2), sku_num long, sku_name string, benefit_reduce_amount decimal(16,2), "
    "feight_fee decimal(16,2), original_total_amount decimal(16,2), final_total_amount decimal(16,2), "
    "final_detail_amount decimal(16,2), if_first_order string, province_name string, "
    "province_area_code string, user_age_group string, user_gender string, dt date, spu_id long, tm_id long, "
    "category3_id long, spu_name string, tm_name string, category3_name string"
)
_ORDER_VALUES = (
    "province_id long, order_status string, user_id long, final_total_amount decimal(16,2), benefit_reduce_amount decimal(16,2), "
    "original_total_amount decimal(16,2), feight_fee decimal(16,2), create_time timestamp, dt date"
)


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "hr").agg(F.sum("order_amount").cast(M.AMOUNT).alias("order_amount"))


_WIDE = {
    "buyers": _BUYERS,
    "headers": Table(f"id long, {ARRIVAL}, {_ORDER_VALUES}", one_each(F.min, "id"), "dt"),
    "lines": Table(f"id long, {ARRIVAL}, {_LINE_VALUES}", one_each(F.min, "id"), "dt"),
    "wide": Table(WIDE_SCHEMA, by="dt"),
    "hours": Table(f"dt date, hr string, order_amount {M.AMOUNT}", _hourly),
}


def _paired(headers: DataFrame, lines: DataFrame, within_seconds: int) -> DataFrame:
    """Lines with the header of their order, created at most that many seconds apart."""
    own = lines.select(
        "order_id", F.col("id").alias("order_detail_id"), F.col("create_time").alias("line_time"), "sku_id", F.col("order_price").alias("sku_price"), "sku_num", "sku_name"
    )
    pairs = own.join(headers.drop(*_columns(ARRIVAL)).withColumnRenamed("id", "order_id"), "order_id")
    return pairs.where(F.abs(F.unix_seconds("line_time") - F.unix_seconds("create_time")) <= within_seconds).drop("line_time")


def _enriched(pairs: DataFrame, dimensions: Dimensions, as_of: str) -> DataFrame:
    sku = dimensions.sku().select(F.col("id").alias("sku_id"), *D.SKU_PARENTS)
    return O.enrich_headers(pairs, dimensions.province(), dimensions.user(as_of)).join(sku, "sku_id", "left")


def join_orders(changes: DataFrame, dimensions: Dimensions, folder: str, checkpoint: str, as_of: str, within_seconds: int = 20) -> Outputs:
    """Join order lines with their headers, split each order's payment and append the wide rows.

    Both sides wait on disk, by day, for as long as it takes. A pair is written by the micro-batch that brings
    the later of its two rows. Of an order or line that arrives repeatedly the first arrival counts. A micro-batch
    looks at all days within twice the time bound of its rows. That covers every version of a row that could
    pair with the same partner, so no line is written twice. Payments go on from the sums of the order's wide rows.

    ``wide`` holds the rows without a valid first-order flag, as that can still change: read them with ``wide_rows``.
    ``hours`` holds the paid amount per day and hour.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        headers, lines = _with_day(O.header_rows(rows)), _with_day(O.line_rows(rows))
        batch.add("buyers", headers)
        days = _days([headers, lines], 2 * within_seconds)
        old_headers, old_lines = batch.known("headers", days), batch.known("lines", days)
        new_headers = batch.add("headers", headers.join(old_headers.select("id"), "id", "left_anti"))
        new_lines = batch.add("lines", lines.join(old_lines.select("id"), "id", "left_anti"))
        pairs = _paired(new_headers.unionByName(old_headers), new_lines, within_seconds).unionByName(_paired(new_headers, old_lines, within_seconds))
        enriched = _enriched(pairs, dimensions, as_of).withColumns({"final_detail_amount": F.lit(None).cast(O.MONEY), "if_first_order": F.lit(None).cast("string")})
        written = batch.add("wide", O.allocate_payment(enriched, O.allocated(batch.known("wide", days))))
        batch.add("hours", M.amount_by_hour(written))

    kept = Outputs(changes.sparkSession, folder, _WIDE)
    kept.follow(changes.where(F.col("table").isin("order_info", "order_detail")), step, checkpoint)
    return kept


def wide_rows(kept: Outputs) -> DataFrame:
    """The wide table of ``join_orders`` with the first-order flag as it stands now."""
    return with_first_order_flag(kept.read("wide"), kept.read("buyers"), "order_id").select(*O.WIDE_COLUMNS)


# ---- payment split --------------------------------------------------------------------

# Header-line pairs before the split.
JOINED_SCHEMA = WIDE_SCHEMA.replace("final_detail_amount decimal(16,2), ", "")
REMEMBERED_SECONDS = 10 * 60


def _remembered(sums: DataFrame) -> DataFrame:
    return sums.where(F.unix_seconds("seen_at") > F.unix_seconds(F.current_timestamp()) - REMEMBERED_SECONDS)


_SPLIT = {
    "wide": Table(WIDE_SCHEMA),
    "sums": Table(
        f"order_id long, seen_at timestamp, value_before {O.CENTS}, share_before {O.CENTS}, lines array<long>",
        lambda sums: one_each(F.max, "order_id")(_remembered(sums)),
    ),
}


def allocate_payments(joined: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Append the joined rows with ``final_detail_amount``.

    An order's running sums, and which of its lines are split already, are forgotten ten minutes after its last row
    came in, by the clock: rows whose order is older than others already seen are neither late nor dropped.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        before = _remembered(batch.known("sums"))
        # Dealt out by order once, for all that follows.
        fresh = rows.repartition("order_id").dropDuplicates(["order_id", "order_detail_id"]).join(before.select("order_id", "lines"), "order_id", "left")
        fresh = fresh.where(~F.coalesce(F.array_contains("lines", F.col("order_detail_id")), F.lit(False)))
        split = O.allocate_payment(fresh.withColumn("final_detail_amount", F.lit(None).cast(O.MONEY)), before.drop("seen_at", "lines"))
        written = batch.add("wide", split)
        lines = written.groupBy("order_id").agg(F.collect_list("order_detail_id").alias("lines"))
        sums = O.allocated(written).join(lines, "order_id").unionByName(before.drop("seen_at").join(rows.select("order_id"), "order_id", "left_semi"))
        totals = [F.sum(c).cast(O.CENTS).alias(c) for c in ("value_before", "share_before")]
        batch.add("sums", sums.groupBy("order_id").agg(*totals, F.flatten(F.collect_list("lines")).alias("lines")).withColumn("seen_at", F.current_timestamp()))

    kept = Outputs(joined.sparkSession, folder, _SPLIT)
    kept.follow(joined, step, checkpoint)
    return kept.read("wide")
