"""Readers and writers for input tables, staged JSON Lines files and stored tables."""
