-- uses: scan_locations, check_station_constraints, stripped_targets, resolve_countries
WITH latest AS (
    SELECT *, regexp_replace(locality, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped_locality
    FROM scan_locations
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, record_index DESC, country_id DESC) = 1
)
SELECT target_id, station_id, s.country_id, station_name, provider_name, latitude, longitude,
       NOT EXISTS (SELECT 1 FROM check_station_constraints b
                   WHERE b.country_id = s.country_id AND b.fetched_at = s.fetched_at
                     AND b.page = s.page AND b.record_index = s.record_index) AS valid
FROM stripped_targets t
JOIN resolve_countries c USING (target_id)
JOIN latest s ON s.country_id = c.country_id AND lower(s.stripped_locality) = lower(t.locality)
WHERE length(t.locality) BETWEEN 1 AND 300
