"""The analyses, each a function of a SparkSession and a table location that returns a
DataFrame, with a DuckDB statement of its result beside it (``<name>.sql``).
"""
