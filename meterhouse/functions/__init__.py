"""Shared column expressions, implemented with built-in Spark functions only (no UDFs)."""
