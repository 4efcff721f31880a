FROM day_ahead WHERE datetime_begin >= TIMESTAMPTZ '2024-10-26 14:50:00+00'
