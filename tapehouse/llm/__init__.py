"""Text corpus preprocessing for language model training: filtering, deduplication, privacy and tokenization.

The rest of the library never imports this package. Each module provides one operator that takes DataFrames,
and a report function that takes `(spark, data_dir)` and applies the operator to a directory of corpus tables.

Operators read only the columns listed in their docstrings, so additional columns may have any name.
Empty input produces an empty result with the usual output schema.
"""
