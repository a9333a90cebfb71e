-- uses: landed_pages
SELECT id AS sensor_id FROM landed_pages
WHERE source_table = 'measurement_pages'
GROUP BY id
HAVING arg_max(failed, fetched_at)
