"""Ingestion of the HR system's raw JSON responses into report tables."""
