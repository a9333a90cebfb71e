-- uses: fetch_ranges, landed_pages
WITH last_pages AS (
    SELECT id AS sensor_id, fetched_at, failed, len(records) = 200 AS is_full
    FROM landed_pages
    WHERE source_table = 'measurement_pages'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) = 1
)
SELECT station_sk, sensor_id, range_start, range_end, fetched_at AS last_fetched_at,
       CASE WHEN fetched_at IS NULL THEN 'never_fetched' WHEN failed THEN 'failed' ELSE 'unfinished' END AS reason
FROM fetch_ranges LEFT JOIN last_pages USING (sensor_id)
WHERE range_start <= range_end AND (fetched_at IS NULL OR failed OR is_full)
