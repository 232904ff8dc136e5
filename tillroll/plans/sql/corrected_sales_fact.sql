-- The sales fact with only the latest versions of every sale, and how many earlier ones they replaced.
WITH lines AS (
    SELECT 'online' AS channel, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'offline' AS channel, * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM offline_feed GROUP BY ALL
), judged AS (
    SELECT *, max(refresh_dt) OVER (PARTITION BY channel, id) AS latest, count(*) OVER (PARTITION BY channel, id) AS n,
           count(*) OVER (PARTITION BY channel, id, refresh_dt) AS n_same,
           CAST(replace(retail_price, ',', '.') AS DECIMAL(10,2)) AS retail, CAST(replace(sale_price, ',', '.') AS DECIMAL(10,2)) AS sale
    FROM lines
)
SELECT channel, id AS line_id, CAST(order_id AS BIGINT) AS order_id, CAST(sales_date AS DATE) AS event_dt,
       strftime(CAST(sales_date AS DATE), '%Y_%m') AS month, coalesce(client_id, '-1') AS customer, coalesce(item_id, '-1') AS product,
       coalesce(payment_method, '-1') AS payment, coalesce(shop_online_address, shop_name, '-1') AS store,
       CASE WHEN channel = 'online' THEN coalesce(order_id, '-1') ELSE '-1' END AS delivery, coalesce(emp_id, '-1') AS employee,
       CAST(quantity AS INTEGER) AS quantity, sale AS sale_price, CAST(sale * CAST(quantity AS INTEGER) AS DECIMAL(10,2)) AS total_price,
       CASE WHEN retail IS NULL OR retail = 0 THEN 0.0
            ELSE sign(retail - sale) * ((200 * CAST(100 * abs(retail - sale) AS BIGINT) + CAST(100 * retail AS BIGINT)) // (2 * CAST(100 * retail AS BIGINT))) / 100.0 END AS discount,
       CASE WHEN id IS NULL THEN 0 ELSE n - n_same END AS n_replaced
FROM judged WHERE id IS NULL OR refresh_dt = latest
