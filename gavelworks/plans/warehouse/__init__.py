"""The denormalised warehouse tables: titles, resolutions and the wide base table."""
