"""Short, single-operator jobs that provide common extracts and serve as templates for new jobs."""
