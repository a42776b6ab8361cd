"""Business reports built on operational data."""
