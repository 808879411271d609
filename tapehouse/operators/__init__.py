"""Reusable DataFrame operators for models, loads and reports."""
