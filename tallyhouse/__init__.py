"""Spark jobs that load, validate, report on and replicate payment and shop-order data."""

__version__ = "0.1.0"
