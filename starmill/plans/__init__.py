"""Warehouse definitions (models, checks, metrics, file layouts) and the jobs that run them."""
