"""Key-value stores that follow the stream: hashes of fields, and sets of members.

Every micro-batch sends the fields that changed, with their new values rather than differences, so a
batch that is sent again changes nothing. A change is a row (hash_key, field, value, removed); a row
without a value is a member of a set.

``ChangeTable`` keeps the changes as Parquet and reads the newest one of each field. ``ClientStore``
sends them to a server through a client that the caller supplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CHANGES = "hash_key string, field string, value string, removed boolean"


class KeyValueStore(Protocol):
    def write(self, changes: DataFrame, writer: str, batch_id: int) -> None:
        """Apply a micro-batch's changes. Each hash has one writer, whose batch numbers grow."""


class ChangeTable:
    """Changes on shared storage, in a folder for each writer and micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, changes: DataFrame, writer: str, batch_id: int) -> None:
        folder = f"{self.path}/writer={writer}/batch_id={batch_id}"
        changes.select("hash_key", "field", "value", "removed").write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        """(hash_key, field, value) as the changes left them."""
        changes = self.spark.read.schema(f"{CHANGES}, writer string, batch_id long").parquet(self.path)
        newest = changes.groupBy("hash_key", "field").agg(F.max_by(F.struct("value", "removed"), "batch_id").alias("newest"))
        return newest.where(~F.col("newest.removed")).select("hash_key", "field", "newest.value")


class FieldClient(Protocol):
    """A connection to a server that can write one field, unless it holds a newer batch's value."""

    def write_unless_newer(self, batch_id: int, hash_key: str, field: str, value: str | None, removed: bool) -> None: ...

    def close(self) -> None: ...


class ClientStore:
    """Sends changes from the tasks, with one client per task.

    A task of an old batch may still be running when a newer batch is written. So every field carries
    the number of its batch, and the server compares and sets both in one step.
    """

    def __init__(self, connect: Callable[[], FieldClient]):
        self.connect = connect

    def write(self, changes: DataFrame, writer: str, batch_id: int) -> None:
        connect = self.connect

        def send(rows: Iterator[Row]) -> None:
            client = connect()
            try:
                for row in rows:
                    client.write_unless_newer(batch_id, row.hash_key, row.field, row.value, row.removed)
            finally:
                client.close()

        changes.select("hash_key", "field", "value", "removed").foreachPartition(send)


class RedisClient:
    """Fields in a Redis server; the batch numbers of a hash or set are kept in a hash beside it."""

    WRITE = """
    local newest = tonumber(redis.call('HGET', KEYS[2], ARGV[2]) or '-1')
    if newest > tonumber(ARGV[1]) then return 0 end
    redis.call('HSET', KEYS[2], ARGV[2], ARGV[1])
    if ARGV[3] == 'set' then redis.call('HSET', KEYS[1], ARGV[2], ARGV[4])
    elseif ARGV[3] == 'unset' then redis.call('HDEL', KEYS[1], ARGV[2])
    elseif ARGV[3] == 'join' then redis.call('SADD', KEYS[1], ARGV[2])
    else redis.call('SREM', KEYS[1], ARGV[2]) end
    return 1
    """

    def __init__(self, host: str, port: int = 6379, sets: tuple[str, ...] = ("blacklist",), pipeline_size: int = 1000):
        import redis

        self.sets, self.size, self.waiting = sets, pipeline_size, 0
        self.pipeline = redis.Redis(host=host, port=port).pipeline(transaction=False)

    def write_unless_newer(self, batch_id: int, hash_key: str, field: str, value: str | None, removed: bool) -> None:
        action = ("leave" if removed else "join") if hash_key in self.sets else ("unset" if removed else "set")
        self.pipeline.eval(self.WRITE, 2, hash_key, f"{hash_key}:batches", batch_id, field, action, value or "")
        self.waiting += 1
        if self.waiting == self.size:
            self.pipeline.execute()
            self.waiting = 0

    def close(self) -> None:
        self.pipeline.execute()
