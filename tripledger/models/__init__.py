"""Models that validate incoming trips against previously loaded data."""
