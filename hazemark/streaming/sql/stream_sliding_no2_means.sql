-- uses: current_readings
SELECT station_sk, timezone('UTC', first_day::TIMESTAMP) AS period_start,
       timezone('UTC', (first_day + 3)::TIMESTAMP) AS period_end, count(*) AS reading_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
FROM (SELECT *, timezone('UTC', measurement_timestamp)::DATE - unnest([0, 1, 2]) AS first_day
      FROM current_readings WHERE parameter = 'no2')
GROUP BY ALL
