WITH corrections AS (
    SELECT station_sk, parameter, measurement_timestamp, arg_max(value, delivery_id) AS corrected
    FROM measurement_feed WHERE value IS NOT NULL GROUP BY ALL
)
SELECT station_sk, measurement_timestamp, parameter, coalesce(corrected, value) AS value, unit,
       corrected IS NOT NULL AS matched
FROM fact_air_quality_measurement LEFT JOIN corrections USING (station_sk, parameter, measurement_timestamp)
