-- uses: stripped_targets, placed_facts
WITH asked AS (
    SELECT target_id, placed_facts.*
    FROM stripped_targets JOIN placed_facts
      ON lower(country_name) = lower(country) AND lower(locality_name) = lower(locality)
), pm25_groups AS (
    SELECT target_id, locality_name, country_name, unit,
           count(*) FILTER (measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z') AS readings,
           sum(value) FILTER (measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z') AS total,
           count(DISTINCT timezone('UTC', measurement_timestamp)::DATE) FILTER (value > 25) AS day_count
    FROM asked WHERE parameter = 'pm25'
    GROUP BY target_id, locality_name, country_name, unit
    HAVING readings + day_count > 0
), pm25 AS (
    SELECT DISTINCT ON (target_id) *, count(*) OVER (PARTITION BY target_id) AS group_count FROM pm25_groups
    ORDER BY target_id, readings DESC, day_count DESC, locality_name, country_name, unit
), no2 AS (
    SELECT DISTINCT ON (target_id) *
    FROM (SELECT target_id, locality_name, country_name, station_name, unit,
                 (sum(value) * 10000)::BIGINT / (100 * count(*)) AS hundredths
          FROM asked WHERE parameter = 'no2' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-28 00:00:00Z' GROUP BY ALL)
    ORDER BY target_id, hundredths DESC, station_name, unit
)
SELECT target_id, (round((total * 10000)::BIGINT / (100 * readings)) / 100)::DECIMAL(10, 2) AS pm25_mean,
       pm25.unit AS pm25_unit, coalesce(readings, 0) AS pm25_readings, coalesce(group_count, 0) AS pm25_groups,
       day_count AS exceedance_days, station_name AS top_no2_station,
       (round(hundredths) / 100)::DECIMAL(10, 2) AS top_no2_mean, no2.unit AS no2_unit
FROM load_targets LEFT JOIN pm25 USING (target_id) LEFT JOIN no2 USING (target_id)
