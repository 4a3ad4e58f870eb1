"""Who buys, who has not paid yet, and which pages visits that end in a purchase begin on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.actions import ORDER, PAY, action_kind, id_tokens
from clickwise.session import materialize
from clickwise.sources.tables import TableSource, as_source

SCORES = 5


def score_bounds(users: DataFrame, value: str, group: Column, scores: int = SCORES) -> list:
    """For each score but the first, the value that a user must exceed to get it.

    A user scores above k of ``scores`` when at least that share of all users has a smaller value, so
    each bound is one place in the order of all values. Values are counted first. ``group`` rises with
    the value and takes few different values: running sums over the groups, then within each, find the
    place without sorting all users in one task.
    """
    counts = users.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("group", group)
    groups = counts.groupBy("group").agg(F.sum("n").alias("in_group"))
    total = F.sum("in_group").over(Window.partitionBy())
    up_to = F.sum("in_group").over(Window.orderBy("group"))
    groups = groups.select("group", total.alias("users"), (up_to - F.col("in_group")).alias("before"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("group").orderBy(value))
    placed = counts.join(groups, "group").withColumn("reached", reached)
    bounds = [
        F.min(F.when(F.col("reached") * scores >= F.col("users") * k, F.col(value))).alias(f"above_{k}")
        for k in range(1, scores)
    ]
    return list(placed.agg(*bounds).first())


def buyer_rfm_scores(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and how much they paid for.

    A score tells how many fifths of all buyers have a smaller value, so equal values score alike.
    """
    actions = as_source(tables).read(spark, "user_visit_action")
    bought = F.when(F.col("pay_product_ids").isNull(), 0).otherwise(F.size(id_tokens(F.col("pay_product_ids"))))
    buyers = materialize(
        actions.where(action_kind() == PAY)
        .groupBy("user_id")
        .agg(
            F.max("action_time").alias("last_paid"),
            F.count(F.lit(1)).alias("payments"),
            F.sum(bought).cast("long").alias("items"),
        )
    )

    def score(value: str, group: Column) -> Column:
        passed = F.lit(1)
        for bound in score_bounds(buyers, value, group):
            if bound is not None:
                passed = passed + (F.col(value) > F.lit(bound)).cast("int")
        return passed

    by_day = F.substring("last_paid", 1, 10)
    return buyers.select(
        "*",
        score("last_paid", by_day).alias("recency_score"),
        score("payments", F.call_function("div", F.col("payments"), F.lit(1000))).alias("frequency_score"),
        score("items", F.call_function("div", F.col("items"), F.lit(1000))).alias("volume_score"),
    )


def orders_left_unpaid(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Products that a user ordered and has not paid for since, with the first and last open order.

    A payment settles every earlier order of its product by the same user, in whatever session.
    """
    source = as_source(tables)
    actions = source.read(spark, "user_visit_action")

    def named(kind: str, products: str) -> DataFrame:
        ids = F.explode(F.array_distinct(id_tokens(F.col(products)))).alias("product_id")
        return actions.where(action_kind() == kind).select("user_id", "action_time", ids)

    paid = named(PAY, "pay_product_ids").groupBy("user_id", "product_id").agg(F.max("action_time").alias("last_paid"))
    ordered = named(ORDER, "order_product_ids").distinct()
    still_open = ordered.join(paid, ["user_id", "product_id"], "left").where("last_paid IS NULL OR action_time > last_paid")
    unpaid = still_open.groupBy("user_id", "product_id").agg(
        F.min("action_time").alias("open_since"), F.max("action_time").alias("last_ordered")
    )
    products = source.read(spark, "product_info").select(F.col("product_id").cast("string").alias("product_id"), "product_name")
    return unpaid.join(products, "product_id", "left").select(
        "user_id", "product_id", "product_name", "open_since", "last_ordered"
    )


def landing_page_outcomes(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Sessions per page on which they begin: all, those that saw no other page, and those that order or pay.

    The earliest text of a group is found by sorting. So sessions are brought together first, and a task
    sorts one partition of them, however large the files are.
    """
    actions = as_source(tables).read(spark, "user_visit_action")
    viewed = actions.select("session_id", "action_time", "page_id", action_kind().alias("kind")).repartition("session_id")
    sessions = viewed.groupBy("session_id").agg(
        F.min(F.struct("action_time", "page_id"))["page_id"].alias("landing_page"),
        (F.min("page_id") == F.max("page_id")).alias("bounced"),
        (F.count_if(F.col("kind") == ORDER) > 0).alias("ordered"),
        (F.count_if(F.col("kind") == PAY) > 0).alias("paid"),
    )
    outcomes = [F.count_if(F.col(name)).alias(name) for name in ("bounced", "ordered", "paid")]
    return sessions.groupBy("landing_page").agg(F.count(F.lit(1)).alias("sessions"), *outcomes)
