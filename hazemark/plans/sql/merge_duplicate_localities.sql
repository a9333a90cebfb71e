SELECT locality_sk, min(locality_sk) OVER same_place AS surviving_sk,
       arg_min(locality_name, locality_sk) OVER same_place AS surviving_name,
       if(locality_sk = min(locality_sk) OVER same_place, 0,
          (SELECT count(*) FROM dim_station s WHERE s.locality_sk = l.locality_sk)) AS stations_moved
FROM dim_locality l
WINDOW same_place AS (
    PARTITION BY country_code, lower(regexp_replace(locality_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))
