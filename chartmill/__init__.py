"""Load, validate and analyse health-record extracts on Apache Spark."""

__version__ = "0.1.0"
