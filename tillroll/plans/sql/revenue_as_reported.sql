-- Revenue of each sale month at the end of every later month, judged anew on the lines known by then.
WITH lines AS (
    SELECT 'online' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'offline' AS feed, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM offline_feed GROUP BY ALL
), sales AS (
    SELECT feed, id, refresh_dt, date_trunc('month', refresh_dt) AS arrival_month, strftime(CAST(sales_date AS DATE), '%Y-%m') AS sale_month,
           CAST(CAST(replace(sale_price, ',', '.') AS DECIMAL(10,2)) * CAST(quantity AS INTEGER) AS DECIMAL(10,2)) AS total_price
    FROM lines
), month_ends AS (
    SELECT feed, unnest(generate_series(min(arrival_month), max(arrival_month), INTERVAL 1 MONTH)) AS known FROM sales GROUP BY feed
), known_lines AS (
    SELECT m.known, s.*, max(refresh_dt) OVER (PARTITION BY s.feed, m.known, id) AS latest
    FROM month_ends m JOIN sales s ON s.feed = m.feed AND s.arrival_month <= m.known
), counting AS (
    SELECT * FROM known_lines WHERE (id IS NULL OR refresh_dt = latest) AND sale_month IS NOT NULL
), standing AS (
    SELECT f.feed, f.sale_month, m.known, count(c.feed) AS n_lines, CAST(coalesce(sum(c.total_price), 0) AS DECIMAL(20,2)) AS revenue
    FROM (SELECT feed, sale_month, min(known) AS first FROM counting GROUP BY ALL) f
    JOIN month_ends m ON m.feed = f.feed AND m.known >= f.first
    LEFT JOIN counting c ON c.feed = f.feed AND c.sale_month = f.sale_month AND c.known = m.known
    GROUP BY ALL
)
SELECT feed, sale_month, strftime(known, '%Y-%m') AS known_month, n_lines, revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY feed, sale_month ORDER BY known) AS DECIMAL(20,2)) AS change
FROM standing
