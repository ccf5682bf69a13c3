"""Calibration from observed traffic, and projections of cost, revenue and margin."""
