"""Jobs that export the event and people feeds to warehouse tables and maintain those tables."""
