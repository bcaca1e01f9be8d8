"""End-to-end jobs, from reading inputs to writing results."""
