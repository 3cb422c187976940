"""Read-only queries for dashboards and analysts."""
