-- The ten products with the highest sale price and the ten with the highest unit margin.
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
), agg AS (
    SELECT coalesce(upper(item_name), 'n. a.') AS product_name, max(sale_price) AS price,
           CAST(max(sale_price - retail_price) AS DECIMAL(10,2)) AS margin
    FROM sales GROUP BY 1
), price AS (
    SELECT 'price' AS ranking, CAST(row_number() OVER (ORDER BY price DESC, product_name) AS INTEGER) AS rank,
           product_name, price AS value FROM agg WHERE price IS NOT NULL
), margin AS (
    SELECT 'margin' AS ranking, CAST(row_number() OVER (ORDER BY margin DESC, product_name) AS INTEGER) AS rank,
           product_name, margin AS value
    FROM agg WHERE margin IS NOT NULL
)
SELECT * FROM price WHERE rank <= 10 UNION ALL SELECT * FROM margin WHERE rank <= 10
