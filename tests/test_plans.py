"""Physical plans stay on the JVM, never pair every row with every row, and partition windows."""

import json

import pytest

from clickwise.plans import actions, ads, blacklist, buyers, categories, funnel, reach, regions

QUERIES = {
    "filtered_actions": actions.filtered_actions,
    "action_kind_classify": actions.action_kind_classify,
    "action_category_explode": actions.action_category_explode,
    "category_action_counts": categories.category_action_counts,
    "category_session_action_counts": categories.category_session_action_counts,
    "category_top10": categories.category_top10,
    "category_top10_by_day": categories.category_top10_by_day,
    "category_top10_by_area": categories.category_top10_by_area,
    "category_session_top10": categories.category_session_top10,
    "category_session_top10_all": categories.category_session_top10_all,
    "page_views": funnel.page_views,
    "session_page_transitions": funnel.session_page_transitions,
    "page_conversion_rate": funnel.page_conversion_rate,
    "page_conversion_all_pairs": funnel.page_conversion_all_pairs,
    "page_conversion_by_day": funnel.page_conversion_by_day,
    "area_product_top3": regions.area_product_top3,
    "area_product_top3_filtered": regions.area_product_top3_filtered,
    "area_product_top3_by_day": regions.area_product_top3_by_day,
    "area_product_click_ranking": regions.area_product_click_ranking,
    "ads_log_parse": ads.ads_log_parse,
    "ads_log_rejects": ads.ads_log_rejects,
    "ads_fraud_candidates": ads.ads_fraud_candidates,
    "day_area_city_ads_count": ads.day_area_city_ads_count,
    "day_area_ads_top3": ads.day_area_ads_top3,
    "ads_minute_clicks": ads.ads_minute_clicks,
    "last_hour_ads_trend": ads.last_hour_ads_trend,
    "ads_sliding_hour_totals": ads.ads_sliding_hour_totals,
    "area_ads_top3_kv": ads.area_ads_top3_kv,
    "last_hour_click_kv": ads.last_hour_click_kv,
    "ads_exactly_once_counts": ads.ads_exactly_once_counts,
    "day_area_city_ads_updates": ads.day_area_city_ads_updates,
    "day_area_city_ads_retention": ads.day_area_city_ads_retention,
    "ads_city_area_mismatch": ads.ads_city_area_mismatch,
    "ads_blacklist_detect": blacklist.ads_blacklist_detect,
    "day_area_city_ads_count_clean": blacklist.day_area_city_ads_count_clean,
    "last_hour_ads_trend_clean": blacklist.last_hour_ads_trend_clean,
}

# Windows that may run without a partition key, each over a bounded number of rows.
UNPARTITIONED_WINDOWS = {
    # One row per arrival day of the stream: the latest event time of all earlier days.
    "day_area_city_ads_retention": 1,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    execution = df._jdf.queryExecution()
    return execution.executedPlan().toString() + execution.optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"
    nodes = json.loads(QUERIES[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().toJSON())
    windows = [n for n in nodes if n["class"].endswith("logical.Window")]
    unpartitioned = [n for n in windows if not n["partitionSpec"]]
    assert len(unpartitioned) <= UNPARTITIONED_WINDOWS.get(name, 0), name


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(categories.category_top10(spark, small_dir))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)" in plan
    assert "ReadSchema: struct<user_id:bigint,click_category_id:bigint,order_category_ids:string," \
        "pay_category_ids:string>" in plan


def test_window_check_sees_unpartitioned_windows(spark, small_dir):
    df = ads.day_area_city_ads_retention(spark, small_dir)
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    windows = [n for n in nodes if n["class"].endswith("logical.Window")]
    assert len(windows) == 2
    assert sum(1 for n in windows if not n["partitionSpec"]) == 1


def _first_steps(df) -> str:
    """The plan from the scans up to the first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning", 1)[1]


def test_sessions_are_sorted_after_they_are_brought_together(spark, sf_dir):
    assert "Aggregate" not in _first_steps(buyers.landing_page_outcomes(spark, sf_dir))


def test_clicks_are_counted_per_user_after_they_are_brought_together(spark, sf_dir):
    assert "Aggregate" not in _first_steps(reach.ads_reach(spark, sf_dir))
