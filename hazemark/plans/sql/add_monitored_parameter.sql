-- For a warehouse that does not monitor SO2 yet.
-- uses: scan_station_sensors, clean_measurements, latest_failed_sensors
WITH sensors AS (
    SELECT station_sk, sensor_id, max(list_index) AS list_index
    FROM scan_station_sensors JOIN dim_station USING (station_id)
    WHERE parameter_id = 6 AND sensor_id <> 0
    GROUP BY ALL
), loaded AS (
    SELECT station_sk, measurement_timestamp, arg_min(value, list_index) AS value
    FROM sensors JOIN clean_measurements USING (sensor_id)
    WHERE measurement_timestamp BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00Z' AND TIMESTAMPTZ '2024-01-31 00:00:00Z'
    GROUP BY ALL
)
SELECT station_sk, count(value) AS fact_count, sum(value)::DECIMAL(28, 4) AS value_sum,
       max(measurement_timestamp) FILTER (
           station_sk NOT IN (SELECT station_sk FROM sensors JOIN latest_failed_sensors USING (sensor_id))
       ) AS last_updated_at
FROM dim_station LEFT JOIN loaded USING (station_sk)
GROUP BY station_sk
