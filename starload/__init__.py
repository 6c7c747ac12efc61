"""An incrementally loaded star-schema warehouse of vehicle sales, built on Apache Spark."""

__version__ = "0.1.0"
