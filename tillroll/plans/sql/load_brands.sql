-- Brand entity: one row per feed and raw brand text.
SELECT 'SRC_SALES_ONLINE' AS source_entity, brand AS brand_src_id, upper(brand) AS brand_name
FROM online_feed WHERE brand IS NOT NULL GROUP BY brand
UNION ALL
SELECT 'SRC_SALES_OFFLINE', brand, upper(brand) FROM offline_feed WHERE brand IS NOT NULL GROUP BY brand
