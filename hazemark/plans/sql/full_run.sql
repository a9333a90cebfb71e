-- uses: stripped_targets, match_target_stations, stations_after_load, load_localities
-- uses: monitored_sensors, clean_measurements
WITH loaded AS (
    SELECT station_sk, measurement_timestamp, parameter, value, unit
    FROM stations_after_load
    JOIN monitored_sensors USING (station_id)
    JOIN clean_measurements USING (sensor_id)
    LEFT JOIN ctrl_parameter_high_watermark USING (station_sk, parameter_sk)
    WHERE action <> 'kept'
      AND measurement_timestamp >= coalesce(last_updated_at, TIMESTAMPTZ '2024-01-24 00:00:00Z')
      AND measurement_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY list_index) = 1
), facts AS (
    SELECT *, timezone('UTC', measurement_timestamp)::DATE AS day
    FROM (SELECT * FROM loaded
          UNION ALL
          SELECT * FROM fact_air_quality_measurement
          ANTI JOIN loaded USING (station_sk, parameter, measurement_timestamp))
    JOIN (SELECT station_sk, station_name, locality_sk FROM stations_after_load) USING (station_sk)
    JOIN load_localities USING (locality_sk)
), found AS (
    SELECT 'pm25_trailing_mean' AS report, locality_name, country_name, parameter, unit,
           (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
    FROM facts WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pm25_exceedance_summary' AS report, locality_name, country_name, parameter, unit,
           array_to_string(list_sort(list(DISTINCT day)), ', ') AS exceedance_dates, count(DISTINCT day) AS day_count
    FROM facts WHERE parameter = 'pm25' AND value > 25 GROUP BY locality_name, country_name, parameter, unit
    UNION ALL BY NAME
    SELECT 'no2_top_stations' AS report, locality_name, country_name, station_name, parameter, unit,
           (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
    FROM facts WHERE parameter = 'no2' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-28 00:00:00Z'
    GROUP BY locality_name, country_name, station_name, parameter, unit
    QUALIFY rank() OVER (
        PARTITION BY locality_name, country_name ORDER BY (sum(value) * 10000)::BIGINT / count(*) DESC) = 1
)
SELECT target_id, wanted.report, found.report IS NOT NULL AS has_data, locality_name, country_name, station_name,
       parameter, unit, mean_value, exceedance_dates, day_count
FROM (SELECT *, unnest(['pm25_trailing_mean', 'pm25_exceedance_summary', 'no2_top_stations']) AS report
      FROM stripped_targets
      WHERE target_id IN (SELECT target_id FROM match_target_stations WHERE valid)) wanted
LEFT JOIN found
  ON found.report = wanted.report AND lower(country_name) = lower(country) AND lower(locality_name) = lower(locality)
