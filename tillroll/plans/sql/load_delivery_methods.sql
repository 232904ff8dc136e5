-- Delivery method entity of the online feed: one row per raw method text.
SELECT delivery_method AS delivery_method_src_id, upper(delivery_method) AS delivery_method_name,
       'SRC_SALES_ONLINE' AS source_entity
FROM online_feed WHERE delivery_method IS NOT NULL GROUP BY delivery_method
