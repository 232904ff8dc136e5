-- Lines per feed and sale month, how many arrived in a later month's file, and the largest delay in months.
WITH all_lines AS (
    SELECT feed, CAST(sales_date AS DATE) AS d, refresh_dt FROM (
        SELECT 'online' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt
        FROM online_feed GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'offline' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt
        FROM offline_feed GROUP BY ALL
    ) WHERE sales_date IS NOT NULL
), delays AS (
    SELECT feed, strftime(d, '%Y-%m') AS sale_month,
           CAST((year(refresh_dt) * 12 + month(refresh_dt)) - (year(d) * 12 + month(d)) - 1 AS INTEGER) AS delay
    FROM all_lines
)
SELECT feed, sale_month, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE delay >= 1) AS BIGINT) AS n_late,
       max(delay) AS max_delay
FROM delays GROUP BY 1, 2
