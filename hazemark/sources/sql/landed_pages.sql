-- All pages of the four page tables, each once, with its records and whether its fetch failed.
WITH all_pages AS (
    SELECT 'country_pages' AS source_table, 0::BIGINT AS id, fetched_at, page, body, error FROM country_pages
    UNION SELECT 'location_pages', country_id, fetched_at, page, body, error FROM location_pages
    UNION SELECT 'sensor_pages', station_id, fetched_at, page, body, error FROM sensor_pages
    UNION SELECT 'measurement_pages', sensor_id, fetched_at, page, body, error FROM measurement_pages
), parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS document FROM all_pages
)
SELECT source_table, id, fetched_at, page,
       coalesce(json_extract(document, '$.results[*]'), []) AS records,
       bool_or(error IS NOT NULL OR json_type(document) IS DISTINCT FROM 'OBJECT')
           OVER (PARTITION BY source_table, id, fetched_at) AS failed
FROM parsed
