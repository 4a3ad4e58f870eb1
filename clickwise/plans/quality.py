"""The raw shop log before analysis: what is wrong with it, and a clean, typed copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.actions import UNSET_ID
from clickwise.functions.ads import utc_day
from clickwise.schemas import ACTION_COLUMNS
from clickwise.sinks.catalog import ensure_database, overwrite_table
from clickwise.sources.tables import TableSource, as_source

CLEAN_DATABASE = "shop_clean"
CLEAN_TABLE, QUARANTINE_TABLE = "actions", "actions_without_time"


def _as_rows(counts: DataFrame, checks: list[str]) -> DataFrame:
    """One row per check from a single row with the rows checked and the failures of each."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce("checked", F.lit(0)).cast("long").alias("rows_checked"),
            F.coalesce(name, F.lit(0)).cast("long").alias("rows_failed"),
        )
        for name in checks
    ]
    return counts.select(F.inline(F.array(*results)))


def _repeated(rows: DataFrame, keys: list[str], check: str) -> DataFrame:
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _as_rows(sizes.agg(F.sum("n").alias("checked"), F.sum(F.col("n") - 1).alias(check)), [check])


def shop_data_audit(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Rows checked and rows failed for each check of the shop tables; a row can fail several.

    The three id checks count the log's ids first and compare only the counts with the small tables.
    """
    source = as_source(tables)
    actions, users = source.read(spark, "user_visit_action"), source.read(spark, "user_info")

    click = F.col("click_category_id")
    kinds = [click.isNotNull() & (click != UNSET_ID), F.col("order_category_ids").isNotNull(), F.col("pay_category_ids").isNotNull()]
    set_fields = sum((kind.cast("int") for kind in kinds), F.lit(0))
    in_row = actions.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("date").eqNullSafe(F.substring("action_time", 1, 10))).alias("other_day"),
        F.count_if(set_fields >= 2).alias("mixed_kind"),
    )

    references = {
        "unknown_user": ("user_id", users.select("user_id")),
        "unknown_city": ("city_id", source.read(spark, "city_info").select("city_id")),
        "unknown_product": ("click_product_id", source.read(spark, "product_info").select("product_id")),
    }
    named = [F.struct(F.lit(check).alias("check"), F.col(column).alias("id")) for check, (column, _) in references.items()]
    ids = actions.select(F.inline(F.array(*named))).groupBy("check", "id").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for check, (_, table) in references.items():
        part = table.toDF("id").distinct().select(F.lit(check).alias("check"), "id", F.lit(True).alias("known"))
        known = part if known is None else known.unionByName(part)
    no_product = (F.col("check") == "unknown_product") & ~F.coalesce(F.col("id") > UNSET_ID, F.lit(False))
    missing = F.when(F.col("known").isNull() & ~no_product, F.col("n"))
    by_id = ids.join(known, ["check", "id"], "left").agg(
        F.sum(F.when(F.col("check") == "unknown_user", F.col("n"))).alias("checked"),
        *[F.sum(F.when(F.col("check") == check, missing)).alias(check) for check in references],
    )
    return (
        _as_rows(in_row, ["other_day", "mixed_kind"])
        .unionByName(_as_rows(by_id, list(references)))
        .unionByName(_repeated(actions, ACTION_COLUMNS, "repeated_action"))
        .unionByName(_repeated(users, ["user_id"], "repeated_user"))
    )


def action_instant(text: Column) -> Column:
    """The UTC time of yyyy-MM-dd HH:mm:ss text, or null where it is no valid time."""
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def id_numbers(id_list: Column) -> Column:
    """The 64-bit integers of comma-separated text in their order; other tokens are dropped."""
    tokens = F.transform(F.split(id_list, ",", -1), lambda token: F.trim(token))
    numbers = F.transform(tokens, lambda token: F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("long")))
    return F.filter(numbers, lambda number: number.isNotNull())


def clean_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct action once, typed and with its UTC day; and those whose time is not valid, as given.

    The typed actions lie in the order of their times, so each partition holds few days. They are moved
    to their places once, and repeats, which have the same place, are removed there.
    """
    actions = actions.select(*ACTION_COLUMNS)
    instant = action_instant(F.col("action_time"))
    timed = actions.where(instant.isNotNull()).withColumn("action_time", instant)
    lists = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
    typed = timed.repartitionByRange("action_time", "session_id").distinct().select(
        utc_day(F.unix_millis("action_time")).cast("date").alias("action_date"),
        "date",
        "action_time",
        "user_id",
        "session_id",
        "page_id",
        "search_keyword",
        *[F.nullif(F.col(name), F.lit(UNSET_ID)).alias(name) for name in ("click_category_id", "click_product_id")],
        *[id_numbers(F.col(name)).alias(name) for name in lists],
        "city_id",
    )
    return typed, actions.where(instant.isNull()).distinct()


def shop_actions_clean(spark: SparkSession, tables: str | TableSource, database: str = CLEAN_DATABASE) -> DataFrame:
    """Replace the clean action table, divided by day, and the quarantine table beside it; return the first."""
    typed, without_time = clean_actions(as_source(tables).read(spark, "user_visit_action"))
    ensure_database(spark, database)
    overwrite_table(spark, without_time, f"`{database}`.`{QUARANTINE_TABLE}`")
    return overwrite_table(spark, typed, f"`{database}`.`{CLEAN_TABLE}`", divided_by="action_date", in_place=True)
