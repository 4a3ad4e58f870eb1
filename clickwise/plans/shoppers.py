"""What shoppers search for, what they buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.actions import CLICK, ORDER, PAY, action_kind, id_tokens
from clickwise.functions.formatting import percent_text
from clickwise.sources.tables import TableSource, as_source


def normal_keyword(text: Column) -> Column:
    """Search text in lower case, with single spaces inside and none at either end."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def search_keyword_outcomes(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Searches per keyword, and how many a click, an order or a payment followed in the session.

    A search is followed by an action of a kind when the session's last action of that kind is
    not earlier. So each session needs three times only. They are joined to the searches, not
    computed in a window over the session, because a join can split a session that holds a large
    share of all rows.
    """
    actions = as_source(tables).read(spark, "user_visit_action")
    searches = actions.select(
        "session_id", "action_time", normal_keyword(F.col("search_keyword")).alias("keyword")
    ).where(F.length("keyword") > 0)
    kind = action_kind()
    last_times = (
        actions.where(kind.isNotNull())
        .groupBy("session_id")
        .agg(*[F.max(F.when(kind == k, F.col("action_time"))).alias(k) for k in (CLICK, ORDER, PAY)])
    )
    outcomes = searches.join(last_times, "session_id", "left")
    return outcomes.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col(CLICK) >= F.col("action_time")).alias("clicked"),
        F.count_if(F.col(ORDER) >= F.col("action_time")).alias("ordered"),
        F.count_if(F.col(PAY) >= F.col("action_time")).alias("paid"),
    )


def products_ordered_together(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Pairs of products in the same order: orders with both, and with each of the two.

    Every product is also paired with itself. Those pairs count the orders of one product, so the
    totals come from the pair counts and the log is read once.
    """
    actions = as_source(tables).read(spark, "user_visit_action")
    orders = actions.where(action_kind() == ORDER).select(
        F.array_sort(F.array_distinct(id_tokens(F.col("order_product_ids")))).alias("products")
    )
    firsts = orders.select("products", F.posexplode("products").alias("place", "product_a"))
    rest = F.slice("products", F.col("place") + 1, F.size("products"))
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    alone = F.when(F.col("product_a") == F.col("product_b"), F.col("orders_both"))
    return (
        counts.withColumn("orders_a", F.max(alone).over(Window.partitionBy("product_a")))
        .withColumn("orders_b", F.max(alone).over(Window.partitionBy("product_b")))
        .where("product_a <> product_b")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
    )


def user_return_by_day(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Of the users first seen on each day, how many are active on that and each later day."""
    actions = as_source(tables).read(spark, "user_visit_action")
    # A user's set holds each day once, whatever the number of actions.
    users = actions.groupBy("user_id").agg(F.collect_set("date").alias("days"))
    active = users.select(
        F.array_min("days").alias("first_date"), F.explode("days").alias("active_date")
    )
    counts = active.groupBy("first_date", "active_date").agg(F.count(F.lit(1)).alias("users"))
    on_first_day = F.when(F.col("first_date") == F.col("active_date"), F.col("users"))
    cohorts = counts.withColumn(
        "cohort_users", F.max(on_first_day).over(Window.partitionBy("first_date"))
    )
    return cohorts.select(
        "first_date",
        "active_date",
        "users",
        "cohort_users",
        percent_text(F.col("users"), F.col("cohort_users")).alias("return_rate"),
    )
