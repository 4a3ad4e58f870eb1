"""Operators for preparing language-model training text on Spark.

Each module holds one operator with a general interface over DataFrames, and a thin function of
(session, table folder) that applies it to a whole table. Nothing outside this package imports it.
"""
