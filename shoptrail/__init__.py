"""Clickstream reporting and ad-click fraud detection for online shops, built on PySpark."""

__version__ = "0.1.0"
