"""Scheduled jobs: builds, the daily run and backfills.

Each job is a function that takes a `Warehouse`. A companion entry point takes `(spark, data_dir)`, runs the job
in a sandbox on copies of the directory's tables and returns its output.
"""
