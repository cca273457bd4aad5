"""Ingestion jobs for CSV source files and raw bureau lines."""
