"""Relations that must hold between the analyses, checked on the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from clickwise.plans import actions, ads, blacklist, funnel
from tests.compare import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_starting_before_the_first_arrival_counts_everything(spark, sf_dir):
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    assert _sorted(ads.ads_start_latest_counts(spark, sf_dir, start_at=early)) == _sorted(
        ads.day_area_city_ads_count(spark, sf_dir)
    )


def test_counts_only_shrink_under_dedup_lateness_and_bans(spark, sf_dir):
    full = ads.day_area_city_ads_count(spark, sf_dir).withColumnRenamed("clicks", "full")
    keys = ["day", "area", "city", "ads_id"]
    for smaller in (
        ads.ads_exactly_once_counts(spark, sf_dir),
        ads.day_area_city_ads_retention(spark, sf_dir),
        blacklist.day_area_city_ads_count_clean(spark, sf_dir, threshold=3),
    ):
        joined = smaller.join(full, keys, "left")
        assert joined.where(F.col("full").isNull() | (F.col("clicks") > F.col("full"))).count() == 0


def test_area_totals_equal_city_counts_summed(spark, sf_dir):
    summed = ads.day_area_counts(ads.day_area_city_ads_count(spark, sf_dir), summed=True)
    assert _sorted(summed) == _sorted(ads.day_area_ads_totals(spark, sf_dir))


def test_last_sliding_window_equals_the_last_hour(spark, sf_dir):
    sliding = ads.ads_sliding_hour_totals(spark, sf_dir)
    last = sliding.where(F.col("window_end") == sliding.select(F.max("window_end")).scalar())
    hour = ads.last_hour_ads_trend(spark, sf_dir).groupBy("ads_id").agg(
        F.sum("clicks").cast("long").alias("clicks")
    )
    assert _sorted(last.select("ads_id", "clicks")) == _sorted(hour)


def test_parsed_and_rejected_make_up_the_topic(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/ads_log.parquet").count()
    assert ads.ads_log_parse(spark, sf_dir).count() + ads.ads_log_rejects(spark, sf_dir).count() == total


def test_kept_and_dropped_clicks_make_up_the_parsed_clicks(spark, sf_dir):
    kept = blacklist.ads_clean_clicks(spark, sf_dir, threshold=3)
    dropped = blacklist.ads_blacklisted_clicks(spark, sf_dir, threshold=3)
    assert _sorted(kept.unionByName(dropped)) == _sorted(ads.ads_log_parse(spark, sf_dir))


def test_transitions_never_exceed_views(spark, sf_dir):
    rates = funnel.page_conversion_all_pairs(spark, sf_dir)
    per_source = rates.groupBy("from_page", "views").agg(F.sum("transitions").alias("out"))
    assert per_source.where(F.col("out") > F.col("views")).count() == 0


def test_filter_without_bounds_keeps_each_known_users_actions(spark, sf_dir):
    unbounded = actions.ActionFilter(None, None, 0, 0)
    kept = actions.filtered_actions(spark, sf_dir, unbounded)
    users = spark.read.parquet(f"{sf_dir}/user_info.parquet").groupBy("user_id").count()
    log = spark.read.parquet(f"{sf_dir}/user_visit_action.parquet")
    expected = log.join(users, "user_id").agg(F.sum("count")).first()[0]
    assert kept.count() == expected
