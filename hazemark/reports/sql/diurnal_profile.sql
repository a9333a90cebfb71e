-- uses: dated_facts
SELECT locality_sk, parameter, isodow(measurement_date) > 5 AS is_weekend,
       hour(timezone('UTC', measurement_timestamp))::INTEGER AS hour_of_day, count(*) AS reading_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
FROM dated_facts JOIN dim_station USING (station_sk)
GROUP BY ALL
