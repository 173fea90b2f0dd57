"""PySpark reports, batch loads and streaming jobs for app activity and order data."""

__version__ = "0.1.0"
