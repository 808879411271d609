"""Ingestion of landed data into the raw layer.

Every load quarantines invalid records and inserts only new keys, in a single commit. Existing keys are
never overwritten, so loads are idempotent and can be rerun or resumed at any point.
"""
