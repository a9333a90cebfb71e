-- uses: landed_pages
WITH lists AS (
    SELECT id AS station_id, json_extract(records[1], '$.sensors[*]') AS sensors
    FROM landed_pages
    WHERE source_table = 'sensor_pages' AND NOT failed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page) = 1
), entries AS (
    SELECT station_id, (generate_subscripts(sensors, 1) - 1)::INTEGER AS list_index, unnest(sensors) AS sensor
    FROM lists
)
SELECT station_id, list_index, (sensor ->> 'id')::BIGINT AS sensor_id,
       (sensor ->> '$.parameter.id')::BIGINT AS parameter_id, sensor ->> '$.parameter.units' AS sensor_unit
FROM entries
