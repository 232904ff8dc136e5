-- Online orders whose distinct lines carry more than one distinct delivery fee.
WITH lines AS (SELECT DISTINCT * EXCLUDE (file_name, arrived_at) FROM online_feed),
fees AS (SELECT order_id, CAST(REPLACE(delivery_fee, ',', '.') AS DECIMAL(10,2)) AS fee FROM lines WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT fee) AS BIGINT) AS n_fees, min(fee) AS min_fee,
       max(fee) AS max_fee
FROM fees GROUP BY order_id HAVING count(DISTINCT fee) > 1
