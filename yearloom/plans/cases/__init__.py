"""Pipelines for yearly disease returns, from CSV ingestion to the case dashboard's time series."""
