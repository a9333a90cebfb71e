SELECT station_sk, parameter, min(measurement_timestamp) AS run_start, max(measurement_timestamp) AS run_end, value,
       count(*) AS reading_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_sk, parameter ORDER BY measurement_timestamp)
              - row_number() OVER (PARTITION BY station_sk, parameter, value ORDER BY measurement_timestamp) AS run
    FROM fact_air_quality_measurement
)
GROUP BY station_sk, parameter, value, run
HAVING count(*) >= 6
