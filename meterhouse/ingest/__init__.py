"""Parse and validate raw CSV deliveries, the pricing catalog and gateway events into typed rows."""
