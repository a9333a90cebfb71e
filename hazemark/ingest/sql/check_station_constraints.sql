-- uses: scan_locations
SELECT * FROM (
    SELECT country_id, fetched_at, page, record_index,
           unnest([CASE WHEN station_id IS NULL THEN 'id_missing' END,
                   CASE WHEN station_name IS NULL THEN 'name_missing' END,
                   CASE WHEN length(station_name) > 300 THEN 'name_too_long' END,
                   CASE WHEN length(provider_name) > 200 THEN 'provider_too_long' END,
                   CASE WHEN abs(latitude) > 90 THEN 'latitude_out_of_range' END,
                   CASE WHEN abs(longitude) > 180 THEN 'longitude_out_of_range' END]) AS reason,
           station_id
    FROM scan_locations
)
WHERE reason IS NOT NULL
