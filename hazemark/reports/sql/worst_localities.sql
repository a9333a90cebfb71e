-- uses: placed_facts
SELECT locality_sk, locality_name, country_code,
       (rank() OVER (PARTITION BY country_code ORDER BY (sum(value) * 10000)::BIGINT / count(*) DESC))::INTEGER
           AS locality_rank,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value,
       count(DISTINCT measurement_date) FILTER (value > 25) AS days_above
FROM placed_facts
WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z'
GROUP BY locality_sk, locality_name, country_code
QUALIFY locality_rank <= 5
