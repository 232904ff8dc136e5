-- Customers of each first month who buy in every later month, months without a purchase included.
WITH online_lines AS (
    SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
), offline_lines AS (
    SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM offline_feed GROUP BY ALL
), typed AS (
    SELECT 'online' AS channel, id AS line_id, order_id, CAST(sales_date AS DATE) AS event_dt, client_id, item_id,
           item_name, brand, category, subcategory, province, NULL::VARCHAR AS shop_name, NULL::VARCHAR AS emp_id,
           CAST(REPLACE(retail_price, ',', '.') AS DECIMAL(10,2)) AS retail_price,
           CAST(REPLACE(sale_price, ',', '.') AS DECIMAL(10,2)) AS sale_price,
           CAST(quantity AS INTEGER) AS quantity,
           CAST(REPLACE(delivery_fee, ',', '.') AS DECIMAL(10,2)) AS delivery_fee
    FROM online_lines
    UNION ALL
    SELECT 'offline', id, order_id, CAST(sales_date AS DATE), client_id, item_id, item_name, brand, category,
           subcategory, province, shop_name, emp_id,
           CAST(REPLACE(retail_price, ',', '.') AS DECIMAL(10,2)),
           CAST(REPLACE(sale_price, ',', '.') AS DECIMAL(10,2)),
           CAST(quantity AS INTEGER), NULL::DECIMAL(10,2)
    FROM offline_lines
), sales AS (
    SELECT *, CAST(sale_price * quantity AS DECIMAL(10,2)) AS total_price,
           CAST(round(retail_price * 100) AS BIGINT) AS retail_cents,
           CAST(round((retail_price - sale_price) * 100) AS BIGINT) AS diff_cents
    FROM typed
), active AS (
    SELECT channel AS feed, client_id, date_trunc('month', event_dt) AS month, sum(total_price) AS spent
    FROM sales WHERE client_id IS NOT NULL AND event_dt IS NOT NULL GROUP BY ALL
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY feed, client_id) AS cohort FROM active
), grid AS (
    SELECT c.feed, c.cohort, m.since, c.cohort_size, l.latest
    FROM (SELECT feed, cohort, count(DISTINCT client_id) AS cohort_size FROM cohorts GROUP BY ALL) c
    JOIN (SELECT feed, max(month) AS latest FROM active GROUP BY ALL) l USING (feed)
    JOIN (SELECT unnest(range(0, 2000)) AS since) m ON m.since <= datediff('month', c.cohort, l.latest)
)
SELECT g.feed, strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.since AS INTEGER) AS months_since, g.cohort_size,
       count(a.client_id) AS n_active, count(a.client_id) / g.cohort_size AS retention,
       CAST(coalesce(sum(a.spent), 0) AS DECIMAL(20,2)) AS revenue
FROM grid g LEFT JOIN cohorts a ON a.feed = g.feed AND a.cohort = g.cohort AND datediff('month', a.cohort, a.month) = g.since
GROUP BY g.feed, g.cohort, g.since, g.cohort_size
