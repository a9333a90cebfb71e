SELECT DISTINCT * FROM measurement_feed WHERE COLUMNS(*) IS NOT NULL
