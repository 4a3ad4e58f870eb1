"""Clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Batch jobs read a shop's user-action log and its user, city and product tables; streaming jobs
read an ad-click message topic. Every analysis is a function from DataFrames to a DataFrame, so
the same logic serves ad-hoc queries, scheduled batch runs and micro-batches of a stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
