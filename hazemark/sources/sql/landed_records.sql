-- The records of all good fetches.
-- uses: landed_pages
SELECT source_table, id, fetched_at, page,
       (generate_subscripts(records, 1) - 1)::INTEGER AS record_index, unnest(records) AS record
FROM landed_pages
WHERE NOT failed
