-- uses: placed_facts
SELECT locality_name, country_name, station_name, unit, count(*) AS reading_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value,
       (rank() OVER highest_first)::INTEGER AS station_rank
FROM placed_facts
WHERE parameter = 'no2' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-28 00:00:00Z'
GROUP BY locality_name, country_name, station_name, unit
WINDOW highest_first AS (PARTITION BY locality_name, country_name ORDER BY (sum(value) * 10000)::BIGINT / count(*) DESC)
