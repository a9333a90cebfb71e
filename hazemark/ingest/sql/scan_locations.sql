-- uses: landed_records
SELECT id AS country_id, fetched_at, page, record_index,
       (record ->> 'id')::BIGINT AS station_id,
       record ->> 'name' AS station_name,
       record ->> 'locality' AS locality,
       record ->> '$.provider.name' AS provider_name,
       (record ->> '$.coordinates.latitude')::DOUBLE AS latitude,
       (record ->> '$.coordinates.longitude')::DOUBLE AS longitude
FROM landed_records
WHERE source_table = 'location_pages'
