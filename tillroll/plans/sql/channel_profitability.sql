-- Lines, orders, units, revenue, margin and delivery fees (once per order) per channel.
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
), per_order AS (
    SELECT channel, order_id, count(*) AS n_lines, sum(quantity) AS units, sum(total_price) AS revenue,
           sum((sale_price - retail_price) * quantity) AS margin, max(delivery_fee) AS fee
    FROM sales GROUP BY channel, order_id
)
SELECT channel, CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(count(order_id) AS BIGINT) AS n_orders,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(margin) AS DECIMAL(20,2)) AS margin_vs_retail,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS delivery_fees,
       CAST(sum(revenue) AS DOUBLE) / count(order_id) AS revenue_per_order
FROM per_order GROUP BY channel
