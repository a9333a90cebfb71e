SELECT relation, missing_key, count(*) AS row_count
FROM (
    SELECT 'dim_station.locality_sk' AS relation, locality_sk AS missing_key
    FROM dim_station ANTI JOIN dim_locality USING (locality_sk)
    UNION ALL SELECT 'fact_air_quality_measurement.station_sk', station_sk
    FROM fact_air_quality_measurement ANTI JOIN dim_station USING (station_sk)
    UNION ALL SELECT 'ctrl_parameter_high_watermark.station_sk', station_sk
    FROM ctrl_parameter_high_watermark ANTI JOIN dim_station USING (station_sk)
    UNION ALL SELECT 'ctrl_parameter_high_watermark.parameter_sk', parameter_sk
    FROM ctrl_parameter_high_watermark ANTI JOIN config_parameter_to_monitor USING (parameter_sk)
    UNION ALL SELECT 'measurement_feed.station_sk', station_sk
    FROM measurement_feed ANTI JOIN dim_station USING (station_sk)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
