-- Products by the share of revenue that products with more revenue have.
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
), products AS (
    SELECT coalesce(upper(item_name), 'n. a.') AS product_name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) AS revenue FROM sales GROUP BY 1
), shares AS (
    SELECT *, CASE WHEN revenue > 0 THEN
        CAST(coalesce((SELECT sum(o.revenue) FROM products o WHERE o.revenue > p.revenue AND o.revenue > 0), 0) AS DOUBLE)
        / CAST((SELECT sum(revenue) FROM products WHERE revenue > 0) AS DOUBLE) END AS share_above
    FROM products p
)
SELECT product_name, revenue, share_above, CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM shares
