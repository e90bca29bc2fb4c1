"""Batch jobs: each reads its inputs, applies the operators and publishes the result."""
