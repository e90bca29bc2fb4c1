"""Audits and summaries of trips, deliveries and targets."""
