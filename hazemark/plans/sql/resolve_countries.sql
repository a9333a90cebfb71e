-- uses: stripped_targets, scan_countries
WITH by_stored_name AS (
    SELECT target_id, c.*
    FROM stripped_targets JOIN config_country c ON lower(country_name) = lower(country)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY country_sk) = 1
), taken AS (
    SELECT target_id, c.*,
           coalesce(country_id <> 0 AND length(country_code) BETWEEN 1 AND 20
                    AND length(country_name) BETWEEN 1 AND 150, false) AS usable
    FROM stripped_targets LEFT JOIN scan_countries c ON lower(country_name) = lower(country)
    WHERE target_id NOT IN (SELECT target_id FROM by_stored_name)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY page, record_index) = 1
), added AS (
    SELECT (SELECT coalesce(max(country_sk), 0) FROM config_country) + dense_rank() OVER (ORDER BY country_id),
           country_id, country_code, country_name
    FROM taken
    WHERE usable AND country_id NOT IN (SELECT country_id FROM config_country)
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY page, record_index) = 1
)
SELECT target_id, 'stored' AS status, country_sk, country_id, country_code, country_name FROM by_stored_name
UNION ALL SELECT target_id, 'stored', c.* FROM taken JOIN config_country c USING (country_id) WHERE usable
UNION ALL SELECT target_id, 'inserted', c.* FROM taken JOIN added c USING (country_id) WHERE usable
UNION ALL SELECT target_id, if(page IS NULL, 'unknown', 'invalid'), NULL, NULL, NULL, NULL FROM taken WHERE NOT usable
