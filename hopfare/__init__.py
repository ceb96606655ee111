"""Delivery quoting, road distances and stock settlement for a marketplace, on Apache Spark."""

__version__ = "0.1.0"
