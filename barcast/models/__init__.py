"""Training and scoring of many small per-ticker networks as Spark jobs."""
