SELECT DISTINCT * FROM (
    SELECT delivery_id,
           unnest([CASE WHEN station_sk IS NULL THEN 'station_missing' END,
                   CASE WHEN measurement_timestamp IS NULL THEN 'time_missing' END,
                   CASE WHEN parameter IS NULL THEN 'parameter_missing' END,
                   CASE WHEN value IS NULL THEN 'value_missing' END,
                   CASE WHEN unit IS NULL THEN 'unit_missing' END,
                   CASE WHEN length(parameter) > 50 THEN 'parameter_too_long' END,
                   CASE WHEN length(unit) > 50 THEN 'unit_too_long' END,
                   CASE WHEN station_sk IS NOT NULL AND station_id IS NULL THEN 'station_unknown' END]) AS reason
    FROM measurement_feed LEFT JOIN dim_station USING (station_sk)
)
WHERE reason IS NOT NULL
