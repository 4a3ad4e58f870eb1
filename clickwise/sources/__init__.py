"""Input readers: the shop tables and the ad-click message topic."""

from clickwise.sources.tables import TableSource, as_source, read_catalog_table, read_parquet_table

__all__ = ["TableSource", "as_source", "read_catalog_table", "read_parquet_table"]
