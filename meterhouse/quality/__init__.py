"""Data quality checks, from individual rules to the suite that gates a warehouse build."""
