"""Data quality checks for every layer: the feeds, the raw tables and the built models."""
