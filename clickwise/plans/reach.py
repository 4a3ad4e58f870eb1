"""How many different people saw reason to click an ad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.plans.ads import clean_stored
from clickwise.sources.tables import TableSource, as_source


def reach(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per ad for each day and area, each day, each area, and in total.

    A null day or area stands for all of them. The clicks of a user on an ad are brought together once.
    There each user is marked in one of the rows that a level covers, so that the levels with
    fewer keys add up marks and need no copy of every click.
    """
    ad_user = ["ads_id", "user_id"]
    per_user = clicks.select(*ad_user, "day", "area").repartition(*ad_user).groupBy(*ad_user, "day", "area").agg(
        F.count(F.lit(1)).alias("n")
    )

    def first(within: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy(*ad_user, *within).orderBy(*order)) == 1).cast("long")

    marked = per_user.withColumns({"in_all": first([], ["day", "area"]), "in_day": first(["day"], ["area"]), "in_area": first(["area"], ["day"])})
    sums = [F.sum(name).alias(name) for name in ("in_all", "in_day", "in_area")]
    totals = marked.groupBy("ads_id", "day", "area").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("in_both"), *sums)

    # The level's two bits tell which of day and area it leaves out.
    level = F.grouping_id()
    keys = [F.col(name) for name in ("ads_id", "day", "area")]
    levels = [keys, keys[:2], [keys[0], keys[2]], keys[:1]]
    users = F.when(level == 0, F.sum("in_both")).when(level == 1, F.sum("in_day")).when(level == 2, F.sum("in_area")).otherwise(F.sum("in_all"))
    return totals.groupingSets(levels, *keys).agg(F.sum("n").alias("clicks"), users.alias("users"))


def ads_reach(spark: SparkSession, tables: str | TableSource) -> DataFrame:
    """Reach of every ad among users who are not on the stored blacklist."""
    return reach(clean_stored(spark, as_source(tables)))
