"""Signal research on historical data: backtesting, diagnostics and parameter tuning."""
