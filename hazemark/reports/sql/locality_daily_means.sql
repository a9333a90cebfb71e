-- uses: placed_facts
WITH days AS (
    SELECT locality_sk, locality_name, country_name, parameter, unit, measurement_date, count(*) AS reading_count,
           (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value,
           min(value) AS min_value, max(value) AS max_value
    FROM placed_facts
    GROUP BY ALL
)
SELECT d.*, (d.mean_value - b.mean_value)::DECIMAL(10, 2) AS mean_change
FROM days d
LEFT JOIN days b
  ON b.locality_sk = d.locality_sk AND b.parameter = d.parameter AND b.unit = d.unit
 AND b.measurement_date = d.measurement_date - 1
