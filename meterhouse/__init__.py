"""Warehouse, analytics and cost forecasts for LLM API telemetry, on Apache Spark."""

__version__ = "0.1.0"
