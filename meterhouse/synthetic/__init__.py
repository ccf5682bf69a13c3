"""Seeded resampling of real traffic, and synthetic telemetry for load tests and demos."""
