"""Data-quality gates and layered order analytics on Apache Spark."""

__version__ = "0.1.0"
