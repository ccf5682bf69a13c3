"""Structured Streaming jobs for the gateway event feed and incoming CSV files."""
