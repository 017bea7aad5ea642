"""DuckDB statements stating the final result of the streaming jobs."""
