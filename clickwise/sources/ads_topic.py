"""The ad-click message topic as a streaming DataFrame with the fixed message schema.

In production the topic is a Kafka topic; offsets are tracked only in the stream's checkpoint,
and a job started with no checkpoint reads from the latest offset. Message files in a folder
(Parquet with the same four columns) give the same DataFrame for replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.schemas import ADS_BLACKLIST, ADS_LOG


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def message_files_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = ADS_LOG,
) -> DataFrame:
    """Stream files (Parquet, by default with the topic's four columns) arriving in a folder.

    ``file_glob`` limits the files read, e.g. to one table's file in a shared folder; files are
    taken oldest first, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, whether one file or a folder of parts."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return message_files_stream(spark, path.toString(), None, max_files_per_trigger, schema)
    return message_files_stream(spark, folder, f"{name}.parquet", max_files_per_trigger, schema)


def topic_source_stream(
    spark: SparkSession, source, name: str = "ads_log", schema: StructType = ADS_LOG, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table of a ``TableSource``: a catalog table or a folder's Parquet."""
    if source.database is not None:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        table = reader.table(f"{source.database}.{name}")
        return table.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if source.folder is None:
        raise ValueError("a table source needs a folder or a database")
    return table_stream(spark, source.folder, name, schema, max_files_per_trigger)


def blacklist_edits(spark: SparkSession, source, name: str = "ads_blacklist") -> DataFrame:
    """The stored blacklist as a stream of edits (user_id, at, listed) that hold from the start."""
    users = topic_source_stream(spark, source, name, ADS_BLACKLIST)
    return users.select("user_id", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("listed"))
