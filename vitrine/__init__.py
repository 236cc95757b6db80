"""Spark batch and streaming jobs for e-commerce clickstream, cart and delivery analytics."""

__version__ = "0.2.0"
