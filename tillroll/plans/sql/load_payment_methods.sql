-- Payment method entity: one row per feed and raw method text.
SELECT 'SRC_SALES_ONLINE' AS source_entity, payment_method AS payment_method_src_id, upper(payment_method) AS payment_name
FROM online_feed WHERE payment_method IS NOT NULL GROUP BY payment_method
UNION ALL
SELECT 'SRC_SALES_OFFLINE', payment_method, upper(payment_method)
FROM offline_feed WHERE payment_method IS NOT NULL GROUP BY payment_method
