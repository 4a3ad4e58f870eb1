"""The batch task writes the four analyses; loading replaces tables instead of appending."""

from pyspark.sql import functions as F

from clickwise.plans import actions, categories, funnel, offline, quality, regions
from clickwise.plans.actions import ActionFilter
from clickwise.schemas import USER_VISIT_ACTION
from clickwise.sinks.catalog import CatalogResultSink
from clickwise.sources.tables import TableSource
from tests.compare import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_offline_task_writes_each_analysis(spark, sf_dir):
    sink = CatalogResultSink(spark, "offline_test")
    for _ in range(2):
        task_id = offline.run_offline_task(spark, sf_dir, sink, task_id="t-1")
    assert task_id == "t-1"
    assert _rows(sink.read("category_top10")) == _rows(
        categories.category_top10(spark, sf_dir, task_id="t-1")
    )
    assert _rows(sink.read("category_top10_session_count")) == _rows(
        categories.category_session_top10(spark, sf_dir, task_id="t-1")
    )
    assert _rows(sink.read("page_conversion_rate")) == _rows(
        funnel.page_conversion_rate(spark, sf_dir, task_id="t-1")
    )
    assert _rows(sink.read("area_click_top10")) == _rows(regions.area_product_top3(spark, sf_dir))


def test_task_writes_beside_tables_of_another_catalog(spark, small_dir):
    # Made-up leftovers: files where a session with a catalog of its own would have put its tables.
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    for table in offline.RESULT_TABLES:
        spark.range(3).write.parquet(f"{warehouse}/shared_test.db/{table}")
    offline.run_offline_task(spark, small_dir, CatalogResultSink(spark, "shared_test"), task_id="t-3")
    for table in offline.RESULT_TABLES:
        assert spark.read.parquet(f"{warehouse}/shared_test.db/{table}").count() == 3
    stored = spark.table("shared_test.category_top10")
    assert _rows(stored) == _rows(categories.category_top10(spark, small_dir, task_id="t-3"))


def test_rows_are_replaced_beside_tables_of_another_catalog(spark, small_dir):
    # A made-up leftover where a session with a catalog of its own would have put its table.
    spark.range(3).write.parquet(f"{spark.conf.get('spark.sql.warehouse.dir')}/replaced_test.db/category_top10")
    sink, top = CatalogResultSink(spark, "replaced_test"), categories.category_top10(spark, small_dir, task_id="t-4")
    for _ in range(2):
        sink.replace_rows(top, "category_top10")
        assert _rows(sink.read("category_top10")) == _rows(top)


def test_each_analysis_leaves_its_result_table(spark, sf_dir):
    for stored, computed, table in (
        (offline.stored_category_top10, categories.category_top10, "category_top10"),
        (offline.stored_category_sessions, categories.category_session_top10, "category_top10_session_count"),
        (offline.stored_page_conversion, funnel.page_conversion_rate, "page_conversion_rate"),
    ):
        for _ in range(2):  # the second run replaces the rows
            rows = stored(spark, sf_dir, task_id="t-2")
        expected = computed(spark, sf_dir, task_id="t-2")
        assert rows.columns == expected.columns
        assert _rows(spark.table(f"shop_reports.{table}")) == _rows(rows) == _rows(expected)
    assert _rows(offline.stored_area_products(spark, sf_dir)) == _rows(regions.area_product_top3(spark, sf_dir))


def test_a_range_of_dates_reads_only_its_days(spark, small_dir):
    offline.shop_actions_load(spark, small_dir, database="days_test")
    source, when = TableSource(database="days_test"), ActionFilter("2025-06-05", "2025-06-06", None, None)
    rows = actions.filtered_actions(spark, source, when)
    assert {path.split("date=")[1][:10] for path in rows.inputFiles() if "date=" in path} == {"2025-06-05", "2025-06-06"}
    assert _rows(rows) == _rows(actions.filtered_actions(spark, small_dir, when))


def test_shop_actions_load_replaces_the_table(spark, small_dir):
    first_count = offline.shop_actions_load(spark, small_dir, database="load_test").count()
    again = offline.shop_actions_load(spark, small_dir, database="load_test")
    source = spark.read.parquet(f"{small_dir}/user_visit_action.parquet")
    assert again.columns == source.columns
    assert _rows(again) == _rows(source)
    assert first_count == source.count()
    assert spark.table("load_test.user_info").count() == spark.read.parquet(
        f"{small_dir}/user_info.parquet"
    ).count()


def test_topic_streams_from_a_catalog_table(spark, small_dir):
    from clickwise.plans import ads
    from clickwise.sinks.catalog import ensure_database, overwrite_table
    from clickwise.schemas import ADS_BLACKLIST, ADS_LOG
    from clickwise.sources.tables import TableSource
    from clickwise.streaming import parse

    ensure_database(spark, "topic_test")
    overwrite_table(spark, spark.read.parquet(f"{small_dir}/ads_log.parquet"), "topic_test.ads_log", ADS_LOG)
    overwrite_table(
        spark, spark.read.parquet(f"{small_dir}/ads_blacklist.parquet"), "topic_test.ads_blacklist",
        ADS_BLACKLIST,
    )
    streamed = parse.ads_log_parse_stream(spark, TableSource(database="topic_test"))
    assert _rows(streamed) == _rows(ads.ads_log_parse(spark, small_dir))


def test_clean_actions_ignore_repeats_and_quarantine_bad_times(spark):
    # Made-up rows: a repeat, times that don't exist, and id lists with signs, blanks and other text.
    def action(time, ids):
        return ("2025-01-01", 1, "s", 1, time, None, -1, None, ids, None, None, None, 3)

    times = ["2025-02-28 23:59:59", "2025-02-28 23:59:59", "2025-02-30 00:00:00", "2025-2-28 00:00:00", "2025-02-28 00:00:00\n", "2025-02-28 24:00:00"]
    rows = [action(time, " 2,+1,x,,-3 ,1.5,9223372036854775808,2") for time in times] + [action("2024-02-29 00:00:00", "")]
    typed, without_time = quality.clean_actions(spark.createDataFrame(rows, USER_VISIT_ACTION))
    found = sorted((str(r.action_date), r.click_category_id, r.order_category_ids, r.pay_category_ids) for r in typed.collect())
    assert found == [("2024-02-29", None, [], None), ("2025-02-28", None, [2, 1, -3, 2], None)]
    assert sorted(r.action_time for r in without_time.collect()) == sorted(times[2:])


def test_clean_actions_move_once_and_lie_in_the_order_of_their_times(spark, sf_dir):
    typed, _ = quality.clean_actions(spark.read.parquet(f"{sf_dir}/user_visit_action.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = typed.groupBy(F.spark_partition_id().alias("part")).agg(
            F.min("action_time").alias("first"), F.max("action_time").alias("last")
        ).orderBy("part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spans) == 8
    assert all(one.last <= following.first for one, following in zip(spans, spans[1:]))
    assert typed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
