FROM ${spot_hours}
