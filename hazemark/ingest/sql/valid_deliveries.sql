SELECT DISTINCT * FROM measurement_feed
WHERE measurement_timestamp IS NOT NULL AND value IS NOT NULL AND length(parameter) <= 50 AND length(unit) <= 50
  AND station_sk IN (SELECT station_sk FROM dim_station)
