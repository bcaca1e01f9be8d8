"""Daily price bars, technical indicators and per-ticker forecasts on Apache Spark."""
