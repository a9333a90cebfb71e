SELECT p.station_sk, p.measurement_timestamp, p.value AS pm25_value,
       if(n.measurement_timestamp >= p.measurement_timestamp - INTERVAL 3 HOUR, n.measurement_timestamp, NULL)
           AS no2_timestamp,
       if(no2_timestamp IS NULL, NULL, n.value) AS no2_value
FROM (SELECT * FROM fact_air_quality_measurement WHERE parameter = 'pm25' AND value > 25) p
ASOF LEFT JOIN (SELECT * FROM fact_air_quality_measurement WHERE parameter = 'no2') n
  ON n.station_sk = p.station_sk AND n.measurement_timestamp <= p.measurement_timestamp
