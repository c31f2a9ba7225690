"""Batch jobs composed from the KPI plans."""
