"""The command line runs the batch task and the stream job."""

import os

from clickwise.cli import main
from clickwise.plans import ads, categories
from clickwise.sinks.kv import ChangeTable
from tests.compare import spark_rows
from tests.test_stream_job import _split_topic


def test_offline_command(spark, small_dir):
    task_id = main(["offline", "--tables", small_dir, "--results-database", "cli_test", "--task-id", "t-cli"])
    assert task_id == "t-cli"
    assert sorted(spark_rows(spark.table("cli_test.category_top10")), key=repr) == sorted(
        spark_rows(categories.category_top10(spark, small_dir, task_id="t-cli")), key=repr
    )


def test_stream_command(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    _split_topic(small_dir, topic)
    folder = str(tmp_path / "stream")
    main(["stream", "--message-folder", topic, "--max-files", "4", "--blacklist", small_dir, "--folder", folder, "--no-detection", "--once"])
    contents = ChangeTable(spark, os.path.join(folder, "store")).read()
    want = ads.day_area_city_kv(ads.day_area_city_ads_count(spark, small_dir))
    got = contents.where(contents.hash_key == ads.DAY_AREA_CITY_ADS_HASH)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)
