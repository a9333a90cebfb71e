-- uses: landed_pages
SELECT source_table, timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS fetches,
       sum(pages)::BIGINT AS page_count, count(*) FILTER (failed) AS failed_fetches,
       count(*) FILTER (NOT failed AND last_size = 200) AS unfinished_fetches,
       count(*) FILTER (NOT failed AND size = 0) AS empty_fetches, sum(if(failed, 0, size))::BIGINT AS record_count
FROM (
    SELECT source_table, id, fetched_at, failed, count(*) AS pages, sum(len(records)) AS size,
           arg_max(len(records), page) AS last_size
    FROM landed_pages
    GROUP BY ALL
)
GROUP BY ALL
