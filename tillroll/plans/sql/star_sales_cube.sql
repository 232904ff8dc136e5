-- Sales by channel, store, month and payment method with all subtotals.
WITH online_lines AS (
    SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
), offline_lines AS (
    SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM offline_feed GROUP BY ALL
), typed AS (
    SELECT 'online' AS channel, id AS line_id, order_id, CAST(sales_date AS DATE) AS event_dt, client_id, item_id,
           item_name, brand, category, subcategory, province, NULL::VARCHAR AS shop_name, NULL::VARCHAR AS emp_id, shop_online_address AS web, payment_method,
           CAST(REPLACE(retail_price, ',', '.') AS DECIMAL(10,2)) AS retail_price,
           CAST(REPLACE(sale_price, ',', '.') AS DECIMAL(10,2)) AS sale_price,
           CAST(quantity AS INTEGER) AS quantity,
           CAST(REPLACE(delivery_fee, ',', '.') AS DECIMAL(10,2)) AS delivery_fee
    FROM online_lines
    UNION ALL
    SELECT 'offline', id, order_id, CAST(sales_date AS DATE), client_id, item_id, item_name, brand, category,
           subcategory, province, shop_name, emp_id, NULL, payment_method,
           CAST(REPLACE(retail_price, ',', '.') AS DECIMAL(10,2)),
           CAST(REPLACE(sale_price, ',', '.') AS DECIMAL(10,2)),
           CAST(quantity AS INTEGER), NULL::DECIMAL(10,2)
    FROM offline_lines
), sales AS (
    SELECT *, CAST(sale_price * quantity AS DECIMAL(10,2)) AS total_price,
           CAST(round(retail_price * 100) AS BIGINT) AS retail_cents,
           CAST(round((retail_price - sale_price) * 100) AS BIGINT) AS diff_cents
    FROM typed
), keyed AS (
    SELECT s.channel, CASE WHEN s.channel = 'online' THEN coalesce(upper(web), 'n. a.') ELSE coalesce(upper(shop_name), 'n. a.') END AS store,
           coalesce(strftime(event_dt, '%Y-%m'), 'n. a.') AS year_month, coalesce(upper(payment_method), 'n. a.') AS payment_name,
           CASE WHEN order_id IS NOT NULL THEN (s.channel, order_id) END AS order_key, CASE WHEN client_id IS NOT NULL THEN (s.channel, client_id) END AS client_key,
           quantity, total_price
    FROM sales s
)
SELECT channel, store, year_month, payment_name, count(*) AS n_lines, count(DISTINCT order_key) AS n_orders, count(DISTINCT client_key) AS n_customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM keyed GROUP BY CUBE (channel, store, year_month, payment_name)
