"""Fixed-schema readers and cleaning rules for each raw input."""
