-- uses: landed_records
WITH texts AS (
    SELECT id AS sensor_id, fetched_at, page, record_index,
           record ->> 'value' AS value_text, record ->> '$.period.datetimeFrom.utc' AS time_text
    FROM landed_records
    WHERE source_table = 'measurement_pages'
), typed AS (
    SELECT *,
           regexp_full_match(value_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS is_number,
           CASE WHEN is_number
                THEN TRY_CAST(printf('%.4f', TRY_CAST(value_text AS DOUBLE)) AS DECIMAL(10, 4)) END AS value,
           CASE WHEN regexp_full_match(
                         time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(if(regexp_matches(time_text, 'T.*[Z+-]'), time_text, time_text || 'Z') AS TIMESTAMPTZ)
           END AS measurement_timestamp
    FROM texts
)
SELECT sensor_id, fetched_at, page, record_index, measurement_timestamp, value,
       CASE WHEN value_text IS NULL THEN 'value_missing'
            WHEN NOT is_number THEN 'value_not_numeric'
            WHEN value IS NULL THEN 'value_out_of_range'
            WHEN coalesce(time_text, '') = '' THEN 'time_missing'
            WHEN measurement_timestamp IS NULL THEN 'time_invalid' END AS reason
FROM typed
