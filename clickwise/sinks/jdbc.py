"""Result tables in a relational database over JDBC.

Writes run on the executors, one connection per task, with batched inserts. The database's
driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcResultSink:
    """A JDBC database that receives result tables."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000

    def replace_rows(self, df: DataFrame, table: str) -> None:
        """Empty the table and insert the rows, keeping its definition (truncate, then insert)."""
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(self.batch_size))
            .jdbc(self.url, table, properties=dict(self.properties))
        )

    def recreate(self, df: DataFrame, table: str) -> None:
        """Drop and recreate the table from the rows."""
        (
            df.write.mode("overwrite")
            .option("batchsize", str(self.batch_size))
            .jdbc(self.url, table, properties=dict(self.properties))
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))
