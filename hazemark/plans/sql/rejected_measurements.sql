-- uses: scan_measurements
SELECT sensor_id, fetched_at, page, record_index, reason FROM scan_measurements WHERE reason IS NOT NULL
