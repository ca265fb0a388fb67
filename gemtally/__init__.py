"""Game-economy analytics on Apache Spark: from event topics to revenue, retention and card metrics."""

__version__ = "0.1.0"
