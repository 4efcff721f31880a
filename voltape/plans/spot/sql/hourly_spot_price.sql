SELECT * EXCLUDE (n_values) FROM ${spot_hours}
