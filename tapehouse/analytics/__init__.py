"""Analytics reports on the daily fact table.

Each report has two parts: a DataFrame transformation, and a `(spark, data_dir)` entry point that loads its
inputs. `facts` is always a DataFrame with `ticker`, `trade_date` and the columns the transformation references.
Every report processes all stocks in a single pass; results are unordered unless stated otherwise.
"""
