"""Feed health checks and key integrity checks for the operational data."""
