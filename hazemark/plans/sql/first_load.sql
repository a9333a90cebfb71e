-- uses: stripped_targets, scan_countries, scan_locations, check_station_constraints
-- uses: scan_station_sensors, clean_measurements
WITH taken AS (
    SELECT target_id, locality, c.*
    FROM stripped_targets JOIN scan_countries c ON lower(country_name) = lower(country)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY page, record_index) = 1
), resolved AS (
    SELECT target_id, locality, country_id,
           first_value(country_code) OVER (PARTITION BY country_id ORDER BY page, record_index) AS country_code
    FROM taken
    WHERE country_id <> 0 AND length(taken.country_code) BETWEEN 1 AND 20 AND length(country_name) BETWEEN 1 AND 150
), latest AS (
    SELECT * FROM scan_locations
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, record_index DESC, country_id DESC) = 1
), matched AS (
    SELECT s.*, t.country_code,
           first_value(t.locality) OVER (PARTITION BY country_code, lower(t.locality) ORDER BY target_id)
               AS locality_name
    FROM resolved t
    JOIN latest s
      ON s.country_id = t.country_id
     AND lower(regexp_replace(s.locality, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = lower(t.locality)
    WHERE length(t.locality) BETWEEN 1 AND 300
), sensors AS (
    SELECT station_id, locality_name, country_code, sensor_id, max(list_index) AS place,
           if(arg_max(parameter_id, list_index) = 2, 'pm25', 'no2') AS parameter
    FROM (SELECT * FROM matched ANTI JOIN check_station_constraints USING (country_id, fetched_at, page, record_index))
    JOIN scan_station_sensors USING (station_id)
    WHERE parameter_id IN (2, 5) AND sensor_id <> 0
    GROUP BY ALL
)
SELECT station_id, parameter, measurement_timestamp, value, 'µg/m³' AS unit, locality_name, country_code
FROM sensors JOIN clean_measurements USING (sensor_id)
WHERE measurement_timestamp BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00Z' AND TIMESTAMPTZ '2024-01-31 00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY station_id, parameter, measurement_timestamp ORDER BY place) = 1
