"""Counts are added up within a task before they are shuffled to a state."""

from pyspark.sql import functions as F

from clickwise.streaming.leaders import area_leaders
from clickwise.streaming.screening import count_within_tasks


def test_equal_clicks_of_a_task_become_one_row(spark):
    clicks = spark.range(0, 30_000, 1, 1).select(
        F.lit("u").alias("user_id"), F.timestamp_seconds(F.lit(0)).alias("arrival_ts"), F.lit(None).cast("string").alias("day"),
        F.lit("A").alias("area"), F.lit("B").alias("city"), F.lit("1").alias("ads_id"), F.lit(None).cast("timestamp").alias("ts"),
    )
    assert [(r.user_id, r.day, r.pane_ms, r.clicks) for r in count_within_tasks(clicks).collect()] == [("u", None, None, 30_000)]


def test_rankings_get_sums_and_not_single_counts(spark, tmp_path):
    counts = spark.range(0, 30_000, 1, 1).selectExpr("'2025-06-14' AS day", "'A' AS area", "string(id % 5) AS ads_id", "1L AS clicks")
    counts.write.parquet(str(tmp_path / "counts"))
    stream = spark.readStream.schema(counts.schema).parquet(str(tmp_path / "counts"))
    plan = area_leaders(stream)._jdf.queryExecution().analyzed().toString()
    assert plan.index("TransformWithState") < plan.index("MapInArrow")
