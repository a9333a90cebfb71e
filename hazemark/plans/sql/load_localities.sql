-- uses: stripped_targets, resolve_countries, match_target_stations
WITH asked AS (
    SELECT locality, country_code, country_name
    FROM stripped_targets JOIN resolve_countries USING (target_id)
    WHERE target_id IN (SELECT target_id FROM match_target_stations)
    QUALIFY row_number() OVER (PARTITION BY country_code, lower(locality) ORDER BY target_id) = 1
), matched AS (
    SELECT a.*, min(locality_sk) AS locality_sk
    FROM asked a
    LEFT JOIN dim_locality l
      ON l.country_code = a.country_code
     AND lower(regexp_replace(l.locality_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = lower(a.locality)
    GROUP BY ALL
)
SELECT locality_sk, locality_name, l.country_code, coalesce(m.country_name, l.country_name) AS country_name,
       if(m.locality IS NULL, 'kept', 'updated') AS action
FROM dim_locality l LEFT JOIN matched m USING (locality_sk)
UNION ALL
SELECT (SELECT coalesce(max(locality_sk), 0) FROM dim_locality)
           + row_number() OVER (ORDER BY country_code, lower(locality)),
       locality, country_code, country_name, 'inserted'
FROM matched
WHERE locality_sk IS NULL
