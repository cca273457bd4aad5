"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Each job takes the session, the source directory and an ``output_dir`` for its tables and checkpoints.
When restarted on the same directory, it resumes without losing or duplicating rows. History records may arrive
arbitrarily late, so there are no watermarks, and results do not depend on arrival order or batch boundaries.
"""
