"""Jobs that track people over time using the profile change stream."""
