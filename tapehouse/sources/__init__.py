"""Data sources and storage: input folders, stored tables and the warehouse."""
