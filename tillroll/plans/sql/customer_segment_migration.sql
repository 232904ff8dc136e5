-- Customers by segment now and a quarter earlier, scored at the end of every quarter on all purchases so far.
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
), bought AS (
    SELECT *, year(event_dt) * 4 + quarter(event_dt) - 1 AS q FROM sales WHERE client_id IS NOT NULL AND event_dt IS NOT NULL
), quarters AS (
    SELECT unnest(range(lo, hi + 1)) AS q FROM (SELECT min(q) AS lo, max(q) AS hi FROM bought)
), standings AS (
    SELECT b.channel AS feed, b.client_id, quarters.q, max(event_dt) AS r, count(DISTINCT order_id) AS f, coalesce(sum(total_price), 0) AS m
    FROM quarters JOIN bought b ON b.q <= quarters.q GROUP BY ALL
), segments AS (
    SELECT feed, client_id, q, concat(
        1 + (3 * (rank() OVER (PARTITION BY feed, q ORDER BY r) - 1)) // count(*) OVER (PARTITION BY feed, q),
        1 + (3 * (rank() OVER (PARTITION BY feed, q ORDER BY f) - 1)) // count(*) OVER (PARTITION BY feed, q),
        1 + (3 * (rank() OVER (PARTITION BY feed, q ORDER BY m) - 1)) // count(*) OVER (PARTITION BY feed, q)) AS segment
    FROM standings
)
SELECT s.feed, concat(s.q // 4, '-', s.q % 4 + 1) AS quarter, coalesce(e.segment, 'new') AS from_segment, s.segment AS to_segment, count(*) AS n_customers
FROM segments s LEFT JOIN segments e ON e.feed = s.feed AND e.client_id = s.client_id AND e.q = s.q - 1 GROUP BY 1, 2, 3, 4
