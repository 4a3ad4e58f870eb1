"""Catalog tables: loading input tables and replacing result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.schemas import TABLE_SCHEMAS
from clickwise.sources.tables import TableSource

SHOP_TABLES = ["user_visit_action", "user_info", "city_info", "product_info"]
DIVIDED_BY = {"user_visit_action": "date"}


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order and with its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    schema: T.StructType | None = None,
    divided_by: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Replace catalog table ``table_name`` with df (never append) and return it read back.

    A table divided by a column has a folder for each of its values, so a query that asks for some of
    them reads no others. Rows are dealt out by that column first, for files of an even size; a
    frequent value gets several. With ``in_place`` they already lie that way and are not moved again.
    The column comes last in the stored table, but not in the result.
    """
    rows = bind(df, schema) if schema is not None else df
    writer = (rows.hint("rebalance", divided_by) if divided_by and not in_place else rows).write.mode("overwrite").format("parquet")
    (writer.partitionBy(divided_by) if divided_by else writer).saveAsTable(table_name)
    return spark.table(table_name).select(rows.columns)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if the catalog has none of that name, in a new folder of the warehouse.

    Sessions with catalogs of their own can share a warehouse. Under its default name the folder might
    hold tables that only another session knows, and Spark creates no table over existing files.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/{database}-{uuid.uuid4().hex}.db".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")


def load_shop_tables(
    spark: SparkSession, source: TableSource, database: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """Copy the shop tables from ``source`` into catalog database ``database``.

    Each table is replaced as a whole, bound by name to its fixed schema, values unchanged.
    Returns the loaded tables read back from the catalog.
    """
    ensure_database(spark, database)
    loaded = {}
    for name in names or SHOP_TABLES:
        loaded[name] = overwrite_table(
            spark, source.read(spark, name), f"`{database}`.`{name}`", TABLE_SCHEMAS[name], DIVIDED_BY.get(name)
        )
    return loaded


class CatalogResultSink:
    """Result tables in a catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        ensure_database(spark, database)

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def replace_rows(self, df: DataFrame, table: str) -> None:
        """Empty the table and insert the rows, keeping an existing table's definition."""
        name = self.qualified(table)
        if self.spark.catalog.tableExists(name.replace("`", "")):
            df.select(self.spark.table(name).columns).write.insertInto(name, overwrite=True)
        else:
            df.write.mode("overwrite").format("parquet").saveAsTable(name)

    def recreate(self, df: DataFrame, table: str) -> None:
        """Drop and recreate the table from the rows."""
        df.write.mode("overwrite").format("parquet").saveAsTable(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))
