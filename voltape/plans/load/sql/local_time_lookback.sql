SELECT DISTINCT power_grid, datetime_begin,
       timezone('Europe/Copenhagen', datetime_begin) AS local_begin,
       timezone('Europe/Copenhagen', TIMESTAMPTZ '2025-10-26 14:50:00+00') - INTERVAL 14 HOUR
           AS local_cutoff,
       local_begin >= local_cutoff AS in_local_window,
       datetime_begin >= TIMESTAMPTZ '2025-10-26 00:50:00+00' AS in_elapsed_window
FROM load_forecast
WHERE power_grid IS NOT NULL AND datetime_begin IS NOT NULL
