-- uses: upsert_measurements, upsert_affected_rows
SELECT station_sk, parameter, timezone('UTC', measurement_timestamp)::DATE AS measurement_date,
       count(*) AS reading_count, sum(f.value)::DECIMAL(28, 4) AS value_sum,
       min(f.value) AS min_value, max(f.value) AS max_value, count(action) > 0 AS refreshed
FROM upsert_measurements f LEFT JOIN upsert_affected_rows USING (station_sk, parameter, measurement_timestamp)
GROUP BY ALL
