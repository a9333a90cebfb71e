-- uses: scan_locations
SELECT station_id, station_sk, false AS is_new FROM dim_station
UNION ALL
SELECT station_id,
       (SELECT coalesce(max(station_sk), 0) FROM dim_station) + row_number() OVER (ORDER BY station_id), true
FROM (SELECT station_id FROM scan_locations WHERE station_id IS NOT NULL EXCEPT SELECT station_id FROM dim_station)
