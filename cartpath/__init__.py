"""Conversion funnels, dashboard metrics and customer segmentation for e-commerce, on Spark."""

__version__ = "0.1.0"
