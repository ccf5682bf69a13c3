"""Table definitions and file I/O."""
