-- uses: valid_deliveries
WITH keys AS (
    SELECT station_sk, parameter, measurement_timestamp, count(*) AS deliveries, count(f.value) > 0 AS is_stored
    FROM valid_deliveries LEFT JOIN fact_air_quality_measurement f USING (station_sk, parameter, measurement_timestamp)
    GROUP BY ALL
)
SELECT station_sk, parameter, timezone('UTC', measurement_timestamp)::DATE AS measurement_date,
       sum(deliveries)::BIGINT AS row_count, count(*) FILTER (deliveries > 1 OR is_stored) AS clashing_keys,
       NOT bool_or(deliveries > 1 OR is_stored) AS appended
FROM keys
GROUP BY ALL
