"""Batch jobs that update stored tables in place. Each can be safely interrupted and rerun on the same directory."""
