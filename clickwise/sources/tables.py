"""Read the shop and ad-click tables with their fixed schemas.

A table is found either as Parquet under a folder (``<folder>/<name>.parquet``) or as a catalog
table (``<database>.<name>``). Either way the columns are selected by name and cast to the fixed
schema, so a reordered or widened source still yields the same DataFrame, and Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.schemas import TABLE_SCHEMAS


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read catalog table ``database.name`` and bind it by name to the fixed schema."""
    schema = TABLE_SCHEMAS[name]
    table = spark.table(f"{database}.{name}")
    return table.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class TableSource:
    """Where a job finds its input tables: a Parquet folder or a catalog database."""

    folder: str | None = None
    database: str | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.database is not None:
            return read_catalog_table(spark, self.database, name)
        if self.folder is None:
            raise ValueError("a table source needs a folder or a database")
        return read_parquet_table(spark, self.folder, name)


def as_source(location: str | TableSource) -> TableSource:
    """Accept a folder path or a ready TableSource."""
    if isinstance(location, TableSource):
        return location
    return TableSource(folder=location)
