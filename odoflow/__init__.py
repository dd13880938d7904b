"""Odoflow: enrichment, alerting and analytics for car fleet telemetry on Apache Spark."""

__version__ = "0.1.0"
