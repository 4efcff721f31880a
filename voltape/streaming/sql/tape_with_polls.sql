-- The tape rows that any poll sees, with the time of the first that does.
SELECT *, datetime_begin - INTERVAL 4 HOUR + to_seconds(30 * greatest(
           ceil((epoch_us(received_at) - epoch_us(datetime_begin)) / 3e7) + 480, 0
       )) AS first_seen
FROM ${tape_rows}
WHERE first_seen < datetime_begin - INTERVAL 2 HOUR
