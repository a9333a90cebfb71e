-- uses: scan_measurements
SELECT sensor_id, measurement_timestamp, value, fetched_at
FROM scan_measurements
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, measurement_timestamp ORDER BY fetched_at DESC, page DESC, record_index DESC) = 1
