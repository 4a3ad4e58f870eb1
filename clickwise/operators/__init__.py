"""Reusable DataFrame operators: size-checked joins, top-k per group, session steps and
share-of-total summaries.
"""
