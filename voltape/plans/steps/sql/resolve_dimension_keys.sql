FROM ${keyed_day_ahead}
