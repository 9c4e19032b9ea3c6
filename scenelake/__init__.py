"""Acquire, store and track satellite scenes with Apache Spark."""

__version__ = "0.1.0"
