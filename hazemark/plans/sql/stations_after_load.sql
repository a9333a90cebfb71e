-- uses: stripped_targets, resolve_countries, match_target_stations, load_localities
WITH listed AS (
    SELECT DISTINCT station_id, station_name, provider_name, latitude, longitude, locality_sk
    FROM match_target_stations
    JOIN stripped_targets t USING (target_id)
    JOIN resolve_countries c USING (target_id)
    JOIN load_localities l
      ON l.action <> 'kept' AND l.country_code = c.country_code
     AND lower(regexp_replace(l.locality_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = lower(t.locality)
    WHERE valid
)
SELECT *, 'kept' AS action FROM dim_station ANTI JOIN listed USING (station_id)
UNION ALL
SELECT s.station_sk, l.* REPLACE (s.locality_sk AS locality_sk), 'updated'
FROM listed l JOIN dim_station s USING (station_id)
UNION ALL
SELECT (SELECT coalesce(max(station_sk), 0) FROM dim_station) + row_number() OVER (ORDER BY station_id), *, 'inserted'
FROM listed ANTI JOIN dim_station USING (station_id)
