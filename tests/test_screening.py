"""Screening keeps few, wide states, so its cost does not follow the number of users."""

import datetime as dt

from pyspark.sql import functions as F

from clickwise.plans.ads import parsed_clicks
from clickwise.schemas import ADS_LOG
from clickwise.sources.ads_topic import message_files_stream
from clickwise.streaming.realtime import keyed_state
from clickwise.streaming.screening import screen_clicks

ARRIVED = dt.datetime(2025, 6, 14, tzinfo=dt.timezone.utc)


def test_many_users_share_a_state(spark, tmp_path):
    # Made-up messages: each of 3,000 users clicks once, and one more user three times.
    topic, users = str(tmp_path / "topic"), [*range(3000), 5000, 5000, 5000]
    rows = [(0, i, ARRIVED, f"1749859232858,A,B,{user},1") for i, user in enumerate(users)]
    spark.createDataFrame(rows, ADS_LOG).write.parquet(topic)
    with keyed_state(spark):
        screened = screen_clicks(parsed_clicks(message_files_stream(spark, topic)), threshold=2)
        writer = screened.writeStream.format("parquet").option("path", str(tmp_path / "screened"))
        query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
        query.awaitTermination()
    found = spark.read.parquet(str(tmp_path / "screened"))
    assert found.where("kind = 'clicks' AND accepted").agg(F.sum("clicks")).first()[0] == 3003
    assert [r.user_id for r in found.where("kind = 'member'").collect()] == ["5000"]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 1000
