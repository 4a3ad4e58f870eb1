"""Which ads lead to purchases: payments credited to the buyer's last ad click before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.actions import PAY, action_kind
from clickwise.plans.ads import clean_stored
from clickwise.sources.tables import TableSource, as_source

HOUR_US = 3_600_000_000
EARLIEST, LATEST = -(2**63) + HOUR_US, 2**63 - 1


def credit_last_click(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Clicks, payments and buyers per ad; payments without an earlier click have a null ads_id.

    Takes clicks (user_id, ts, ads_id) and payments (user_id, paid_at). A click and a payment of
    the same instant count as click first; of clicks at one instant the smallest ads_id wins.

    Events are first looked at hour by hour, so that a very active user is spread over many tasks.
    All payments of an hour that come before its first click share one answer, the ad in effect
    at the end of an earlier hour. So the second pass, over a whole user, sees one row per hour
    and ad. A click whose time is outside the timestamp range is counted but earns no payment.
    """
    events = clicks.select(
        "user_id",
        F.coalesce(F.unix_micros("ts"), F.lit(LATEST)).alias("at"),
        "ads_id",
        F.lit(1).alias("clicks"),
        F.lit(0).alias("payments"),
    ).unionByName(
        payments.select(
            "user_id",
            F.coalesce(F.unix_micros("paid_at"), F.lit(EARLIEST)).alias("at"),
            F.lit(None).cast("string").alias("ads_id"),
            F.lit(0).alias("clicks"),
            F.lit(1).alias("payments"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("clicks", "payments")]
    instants = events.groupBy("user_id", "at", "ads_id").agg(*sums)

    last_ad = F.last("ads_id", ignorenulls=True)
    hour = F.call_function("div", F.col("at") - F.pmod("at", F.lit(HOUR_US)), F.lit(HOUR_US))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_order = [F.asc("at"), F.desc_nulls_last("ads_id")]
    in_hour = Window.partitionBy("user_id", "hour").orderBy(*in_order).rowsBetween(*so_far)
    by_user = Window.partitionBy("user_id").orderBy(*in_order).rowsBetween(*so_far)

    hours = instants.withColumn("hour", hour).withColumn("ads_id", last_ad.over(in_hour))
    spans = hours.groupBy("user_id", "hour", "ads_id").agg(*sums, F.max("at").alias("at"))
    credited = spans.withColumn("ads_id", last_ad.over(by_user))
    per_user = credited.groupBy("ads_id", "user_id").agg(*sums)
    return per_user.groupBy("ads_id").agg(*sums, F.count_if(F.col("payments") > 0).alias("buyers"))


def ads_payment_attribution(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Every shop payment credited to the ad that its buyer clicked last before paying."""
    actions = as_source(tables).read(spark, "user_visit_action")
    payments = actions.where(action_kind() == PAY).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.concat("action_time", F.lit("Z")).try_cast("timestamp").alias("paid_at"),
    )
    return credit_last_click(clean_stored(spark, tables), payments)
