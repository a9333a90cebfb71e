SELECT target_id,
       regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS country,
       regexp_replace(locality, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS locality
FROM load_targets
