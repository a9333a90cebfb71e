-- uses: placed_facts
SELECT midnight::DATE AS report_date, locality_name, country_name, unit, count(*) AS reading_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS midnights(midnight)
JOIN placed_facts ON timezone('UTC', measurement_timestamp) BETWEEN midnight - INTERVAL 7 DAY AND midnight
WHERE parameter = 'pm25'
GROUP BY ALL
