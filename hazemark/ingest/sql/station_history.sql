-- uses: scan_locations
WITH sightings AS (
    SELECT *, row(station_name, locality, provider_name, latitude, longitude) AS details
    FROM scan_locations
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, fetched_at ORDER BY page DESC, record_index DESC, country_id DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, (row_number() OVER by_time)::INTEGER AS version_number,
       fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to,
       station_name, locality, provider_name, latitude, longitude
FROM changes
WINDOW by_time AS (PARTITION BY station_id ORDER BY fetched_at)
