"""Taxi trip analytics on Spark, from raw trip records to zone recommendations."""

__version__ = "0.1.0"
