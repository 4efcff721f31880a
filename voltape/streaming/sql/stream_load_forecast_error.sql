FROM ${load_forecast_error}
