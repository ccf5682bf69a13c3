"""Table definitions and refresh logic for the star and snowflake schema marts."""
