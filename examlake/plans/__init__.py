"""Batch jobs that load deliveries from the landing folder into the service tables."""
