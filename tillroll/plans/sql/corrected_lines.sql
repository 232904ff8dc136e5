-- Line ids carried by more than one distinct line, with their distinct sale prices and first and last arrival.
WITH lines AS (
    SELECT 'online' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'offline' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM offline_feed GROUP BY ALL
)
SELECT feed, id AS line_id, CAST(count(*) AS BIGINT) AS n_versions,
       list_sort(list_distinct(list(sale_price) FILTER (WHERE sale_price IS NOT NULL))) AS sale_prices,
       min(refresh_dt) AS first_refresh, max(refresh_dt) AS last_refresh
FROM lines WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
