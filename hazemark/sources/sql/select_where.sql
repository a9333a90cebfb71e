SELECT 'all' AS criteria, * FROM measurement_feed
UNION ALL SELECT 'no2_standard', * FROM measurement_feed WHERE parameter = 'no2' AND unit = 'µg/m³'
UNION ALL SELECT 'pm25_no_unit', * FROM measurement_feed WHERE parameter = 'pm25' AND unit IS NULL
