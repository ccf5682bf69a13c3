"""Statistical fits and predictive models over telemetry."""
