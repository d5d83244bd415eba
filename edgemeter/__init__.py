"""Traffic metering and analytics for content-delivery networks, on PySpark."""

__version__ = "0.1.0"
