-- uses: dated_facts
SELECT 'fact_air_quality_measurement' AS table_name, measurement_date, count(*) AS row_count,
       sum(value)::DECIMAL(28, 4) AS value_sum
FROM dated_facts
GROUP BY measurement_date
UNION ALL SELECT 'config_country', NULL, count(*), NULL FROM config_country
UNION ALL SELECT 'config_parameter_to_monitor', NULL, count(*), NULL FROM config_parameter_to_monitor
UNION ALL SELECT 'dim_locality', NULL, count(*), NULL FROM dim_locality
UNION ALL SELECT 'dim_station', NULL, count(*), NULL FROM dim_station
UNION ALL SELECT 'ctrl_parameter_high_watermark', NULL, count(*), NULL FROM ctrl_parameter_high_watermark
