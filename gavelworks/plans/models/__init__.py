"""Forecasting, scoring, ranking and clustering models built on the operational data."""
