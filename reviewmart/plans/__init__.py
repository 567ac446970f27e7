"""Warehouse builders, reports and batch jobs."""
