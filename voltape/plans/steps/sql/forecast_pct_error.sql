SELECT *, 100 * (forecast - actual) / nullif(actual, 0) AS pct_delta FROM ${resample_hourly}
