"""A Spark data warehouse for daily stock prices and central bank time series."""
