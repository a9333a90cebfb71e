-- uses: landed_pages, landed_records
SELECT page, record_index, (record ->> 'id')::BIGINT AS country_id,
       record ->> 'code' AS country_code, record ->> 'name' AS country_name
FROM landed_records
WHERE source_table = 'country_pages'
  AND fetched_at = (SELECT max(fetched_at) FROM landed_pages WHERE source_table = 'country_pages' AND NOT failed)
