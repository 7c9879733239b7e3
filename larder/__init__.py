"""Larder: Spark jobs for a food trading company's sales, shop, governance and tracing data."""

__version__ = "0.1.0"
