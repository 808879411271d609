"""Warehouse models as DataFrame transformations, from staging views to the star schema."""
