-- uses: placed_facts
SELECT locality_name, country_name, parameter, unit,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
FROM placed_facts
WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z'
GROUP BY ALL
