SELECT * EXCLUDE (seq, prod)
FROM ${trade_tape}
WHERE datetime_begin = TIMESTAMPTZ '2025-10-26 17:00:00+00'
