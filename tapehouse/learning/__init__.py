"""Models fitted on the fact table: portfolio optimization, risk clustering and next-day forecasting."""
