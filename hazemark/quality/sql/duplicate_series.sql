SELECT station_sk, parameter, min(station_sk) OVER (PARTITION BY parameter, readings) AS original_sk, reading_count
FROM (
    SELECT station_sk, parameter, count(*) AS reading_count,
           string_agg(epoch_us(measurement_timestamp) || '=' || value, ' ' ORDER BY measurement_timestamp) AS readings
    FROM fact_air_quality_measurement
    GROUP BY ALL
)
QUALIFY station_sk <> original_sk
