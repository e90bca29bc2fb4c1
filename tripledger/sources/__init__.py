"""Data sources and storage targets."""
