"""Warehouse jobs for a vehicle auction house, written for Apache Spark."""

__version__ = "0.1.0"
