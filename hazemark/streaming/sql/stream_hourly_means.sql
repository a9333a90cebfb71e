-- uses: current_readings
SELECT locality_sk, parameter,
       timezone('UTC', date_trunc('hour', timezone('UTC', measurement_timestamp))) AS hour_start,
       count(*) AS reading_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value,
       max(value) AS max_value
FROM current_readings JOIN dim_station USING (station_sk)
GROUP BY ALL
