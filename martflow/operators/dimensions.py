"""Type-1 dimensions kept current from routed changes: the latest change per key wins.

Deletes never reach a dimension (the routers drop them), so a deleted row keeps
its last value.  Fields are read by name from the change's ``data`` object;
integers may be quoted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import timeparts as T
from martflow.operators.cdc import latest_per_key, of_table

AGE_LOW = "20 岁及以下"
AGE_MID = "21 岁到 30 岁"
AGE_HIGH = "30 岁以上"
GENDER_MALE = "男"
GENDER_FEMALE = "女"

_POSITION = ["msg_partition", "msg_offset", "pos"]


def _fields(changes: DataFrame, table: str, key_path: str, extra: dict) -> DataFrame:
    d = F.col("data")
    return of_table(changes, table).select(
        *_POSITION, "ts", J.integer(d, key_path).alias("id"), *[c(d).alias(n) for n, c in extra.items()]
    ).where(F.col("id").isNotNull())


def province_rows(changes: DataFrame) -> DataFrame:
    return _fields(
        changes,
        "base_province",
        "$.id",
        {
            "name": lambda d: J.text(d, "$.name"),
            "area_code": lambda d: J.text(d, "$.area_code"),
            "iso_code": lambda d: J.text(d, "$.iso_code"),
        },
    )


def province(changes: DataFrame) -> DataFrame:
    return latest_per_key(province_rows(changes), "id", ["name", "area_code", "iso_code"])


def trademark(changes: DataFrame) -> DataFrame:
    rows = _fields(changes, "base_trademark", "$.tm_id", {"tm_name": lambda d: J.text(d, "$.tm_name")})
    return latest_per_key(rows, "id", ["tm_name"])


def category3(changes: DataFrame) -> DataFrame:
    rows = _fields(
        changes,
        "base_category3",
        "$.id",
        {"name": lambda d: J.text(d, "$.name"), "category2_id": lambda d: J.integer(d, "$.category2_id")},
    )
    return latest_per_key(rows, "id", ["name", "category2_id"])


def spu(changes: DataFrame) -> DataFrame:
    rows = _fields(changes, "spu_info", "$.id", {"spu_name": lambda d: J.text(d, "$.spu_name")})
    return latest_per_key(rows, "id", ["spu_name"])


def age_band(age, low: str = AGE_LOW, mid: str = AGE_MID, high: str = AGE_HIGH):
    """Three age bands: under 20, over 30, and the rest (age 20 falls in the middle band)."""
    return F.when(age < 20, F.lit(low)).when(age > 30, F.lit(high)).when(age.isNotNull(), F.lit(mid))


def gender_label(gender, male: str = GENDER_MALE, female: str = GENDER_FEMALE):
    """``'M'`` exactly gives the male label; anything else, NULL included, the female one."""
    return F.when(gender.eqNullSafe(F.lit("M")), F.lit(male)).otherwise(F.lit(female))


def user_rows(changes: DataFrame) -> DataFrame:
    """Decoded user changes with ``birthday_ok`` marking rows that pass validation."""
    d = F.col("data")
    rows = of_table(changes, "user_info").select(
        *_POSITION,
        J.integer(d, "$.id").alias("id"),
        J.text(d, "$.user_level").alias("user_level"),
        T.utc_date(J.text(d, "$.birthday")).alias("birthday"),
        J.text(d, "$.gender").alias("gender"),
    )
    return rows


def user(changes: DataFrame, as_of: str) -> DataFrame:
    """Users with age band (whole days to ``as_of`` div 365) and gender label fixed at ingest."""
    return with_age_and_gender(latest_per_key(valid_users(changes), "id", ["user_level", "birthday", "gender"]), as_of)


def valid_users(changes: DataFrame) -> DataFrame:
    return user_rows(changes).where(F.col("id").isNotNull() & F.col("birthday").isNotNull())


def with_age_and_gender(current: DataFrame, as_of: str) -> DataFrame:
    age = F.expr(f"datediff(DATE'{as_of}', birthday) div 365")
    return current.select(
        "id",
        "user_level",
        "birthday",
        "gender",
        age_band(age).alias("age_group"),
        gender_label(F.col("gender")).alias("gender_name"),
    )


def user_rejects(changes: DataFrame) -> DataFrame:
    """User changes quarantined for a missing id or a missing or impossible birthday."""
    return user_rows(changes).where(F.col("id").isNull() | F.col("birthday").isNull())


# The table, key and name of what a SKU belongs to, and the columns by which the SKU knows them.
PARENTS = [
    ("base_trademark", "$.tm_id", "$.tm_name", "tm_id", "tm_name"),
    ("base_category3", "$.id", "$.name", "category3_id", "category3_name"),
    ("spu_info", "$.id", "$.spu_name", "spu_id", "spu_name"),
]
SKU_VALUES = ["ts", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time"]
SKU_PARENTS = ["spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def parent_rows(changes: DataFrame) -> DataFrame:
    """All changes of brands, leaf categories and SPUs, with the key and name of each."""
    d = F.col("data")
    found = changes.where(F.col("table").isin([p[0] for p in PARENTS]) & F.col("ts").isNotNull())

    def of_each(value: Callable[[str, str], Column]) -> Column:
        return F.coalesce(*[F.when(F.col("table") == table, value(key, name)) for table, key, name, *_ in PARENTS])

    key, name = of_each(lambda key, _: J.integer(d, key)), of_each(lambda _, name: J.text(d, name))
    return found.select(F.col("table").alias("parent"), key.alias("key"), *_POSITION, "received_at", "ts", name.alias("name")).where(F.col("key").isNotNull())


def with_parent_names(skus: DataFrame, parents: DataFrame, known_at: str | None = None) -> DataFrame:
    """Attach the parent names current at each SKU change: among a parent's changes whose
    envelope ``ts`` is at or before the SKU change's ``ts``, the one with the greatest
    position, as the parent's own dimension would keep it. With ``known_at``, a time column
    of ``skus``, only changes count that had arrived by then.

    Each parent is one row holding its few changes, so a parent with very many SKUs is a
    plain join key that Spark can broadcast or split.
    """
    change = F.struct(*_POSITION, "name", "ts", "received_at")
    for table, _, _, key_col, name_col in PARENTS:
        history = parents.where(F.col("parent") == table).groupBy(F.col("key").alias(key_col)).agg(F.collect_list(change).alias("_changes"))
        known = F.filter("_changes", lambda c: (c.ts <= F.col("ts")) & (c.received_at <= F.col(known_at) if known_at else F.lit(True)))
        skus = skus.join(history, key_col, "left").withColumn(name_col, F.array_max(known)["name"]).drop("_changes")
    return skus


def sku_rows(changes: DataFrame) -> DataFrame:
    d = F.col("data")
    return of_table(changes, "sku_info").select(
        *_POSITION,
        "received_at",
        "ts",
        J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.spu_id").alias("spu_id"),
        J.money(d, "$.price").alias("price"),
        J.text(d, "$.sku_name").alias("sku_name"),
        J.integer(d, "$.tm_id").alias("tm_id"),
        J.integer(d, "$.category3_id").alias("category3_id"),
        T.utc_timestamp(J.text(d, "$.create_time")).alias("create_time"),
    ).where(F.col("id").isNotNull())


def sku(changes: DataFrame) -> DataFrame:
    """SKUs with brand, leaf-category and SPU names as they stood at each SKU's latest change."""
    return sku_of_rows(sku_rows(changes), parent_rows(changes))


def sku_of_rows(skus: DataFrame, parents: DataFrame) -> DataFrame:
    return with_parent_names(latest_per_key(skus, "id", SKU_VALUES), parents).select(
        "id",
        "spu_id",
        "price",
        "sku_name",
        "tm_id",
        "category3_id",
        "create_time",
        "tm_name",
        "category3_name",
        "spu_name",
    )


def skus_known_at(lines: DataFrame, skus: DataFrame, parents: DataFrame) -> DataFrame:
    """Attach to each line the attributes of its SKU (``SKU_PARENTS``) that the SKU dimension had when the line
    arrived: only SKU and parent changes count that were received no later than the line."""
    change = F.struct(*_POSITION, "received_at", "ts", "spu_id", "tm_id", "category3_id")
    history = skus.groupBy(F.col("id").alias("sku_id")).agg(F.collect_list(change).alias("_changes"))
    current = F.array_max(F.filter("_changes", lambda c: c.received_at <= F.col("received_at")))
    found = lines.join(history, "sku_id", "left").withColumn("_sku", current).drop("_changes")
    found = found.select("*", *[F.col(f"_sku.{c}").alias(c) for c in ("ts", "spu_id", "tm_id", "category3_id")]).drop("_sku")
    return with_parent_names(found, parents, "received_at").drop("ts")


def sku_parent_renames(skus: DataFrame, trademarks: DataFrame, categories: DataFrame, spus: DataFrame) -> DataFrame:
    """SKUs whose copied brand, leaf-category or SPU name differs from the parent's current name.

    The SKU dimension copies parent names when the SKU itself changes, so a later
    parent rename leaves the SKU stale until its next change.  This audit lists each
    such (SKU, parent) pair; a copied NULL against a named parent counts as stale.
    Parents without a dimension row are reported by the missing-key audit instead.
    Each parent dimension joins on its own key; it is as small as the parent table,
    so the join can broadcast it once AQE has measured it.
    """

    def stale(parent: str, key_col: str, copied_col: str, current: DataFrame, name_col: str) -> DataFrame:
        names = current.select(F.col("id").alias(key_col), F.col(name_col).alias("current_name"))
        return (
            skus.where(F.col(key_col).isNotNull())
            .select(F.col("id").alias("sku_id"), key_col, F.col(copied_col).alias("copied_name"))
            .join(names, key_col, "inner")
            .where(~F.col("copied_name").eqNullSafe(F.col("current_name")))
            .select(
                "sku_id",
                F.lit(parent).alias("parent"),
                F.col(key_col).alias("parent_id"),
                "copied_name",
                "current_name",
            )
        )

    return (
        stale("trademark", "tm_id", "tm_name", trademarks, "tm_name")
        .unionByName(stale("category3", "category3_id", "category3_name", categories, "name"))
        .unionByName(stale("spu", "spu_id", "spu_name", spus, "spu_name"))
    )
