-- Units, revenue, revenue share, mean discount and products per upper-cased brand.
-- The discount is computed in integer cents so halves round away from zero exactly.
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
), disc AS (
    SELECT *, CASE WHEN retail_price IS NULL OR retail_price = 0 THEN 0.0
                   WHEN sale_price IS NULL THEN NULL
                   ELSE sign(diff_cents) * ((200 * abs(diff_cents) + retail_cents) // (2 * retail_cents)) / 100.0 END
              AS discount
    FROM sales
), agg AS (
    SELECT coalesce(upper(brand), 'n. a.') AS brand_name, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, avg(discount) AS mean_discount,
           CAST(count(DISTINCT CASE WHEN item_id IS NOT NULL THEN channel || ':' || item_id END) AS BIGINT) AS n_products
    FROM disc GROUP BY 1
)
SELECT brand_name, units, revenue, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS revenue_share,
       mean_discount, n_products
FROM agg
