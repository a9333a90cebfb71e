-- uses: placed_facts, stripped_targets
SELECT target_id, station_sk, station_name, measurement_timestamp, value, unit
FROM placed_facts
JOIN stripped_targets ON lower(country_name) = lower(country) AND lower(locality_name) = lower(locality)
WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z'
