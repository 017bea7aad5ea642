"""DuckDB statements stating what the publishing and report jobs return."""
