"""DataFrame transformations that work on any schema and key."""
