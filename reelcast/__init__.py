"""Film revenue analysis and forecasting on Apache Spark."""

__version__ = "0.2.0"
