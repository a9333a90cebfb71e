SELECT station_sk, parameter, measurement_timestamp, count(*) AS feed_rows, count(DISTINCT delivery_id) AS deliveries,
       count(f.value) > 0 AS is_stored, len(list_distinct(list(d.value) || list(f.value))) AS distinct_values
FROM measurement_feed d LEFT JOIN fact_air_quality_measurement f USING (station_sk, parameter, measurement_timestamp)
WHERE station_sk IS NOT NULL AND parameter IS NOT NULL AND measurement_timestamp IS NOT NULL
GROUP BY ALL
HAVING feed_rows > 1 OR is_stored
