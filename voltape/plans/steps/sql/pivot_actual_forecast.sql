SELECT * EXCLUDE (actual_revision_id, forecast_revision_id) FROM ${load_actual_vs_forecast}
