"""Triangle counting on edge tables and frequency analytics on item streams, built on Apache Spark."""

__version__ = "0.1.0"
