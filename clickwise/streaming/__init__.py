"""Structured Streaming jobs over the ad-click topic: parsing, screening, totals, top ads and trends."""
