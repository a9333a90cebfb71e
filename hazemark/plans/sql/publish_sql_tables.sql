-- uses: upsert_measurements
SELECT locality_sk, parameter, unit, count(DISTINCT station_sk) AS station_count, count(*) AS reading_count,
       sum(value)::DECIMAL(28, 4) AS value_sum,
       min(measurement_timestamp) AS first_timestamp, max(measurement_timestamp) AS last_timestamp
FROM upsert_measurements LEFT JOIN dim_station USING (station_sk)
GROUP BY ALL
