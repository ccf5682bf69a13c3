"""Cost, usage, reliability and engagement reports."""
