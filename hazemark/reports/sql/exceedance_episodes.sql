-- uses: dated_facts
SELECT locality_sk, min(measurement_date) AS start_date, max(measurement_date) AS end_date,
       count(DISTINCT measurement_date) AS day_count, max(value) AS peak_value
FROM (
    SELECT *, measurement_date - (dense_rank() OVER (PARTITION BY locality_sk ORDER BY measurement_date))::INTEGER
                  AS run
    FROM dated_facts JOIN dim_station USING (station_sk)
    WHERE parameter = 'pm25' AND value > 25
)
GROUP BY locality_sk, run
