"""Grid load: forecasts, meter readings and forecast error."""
