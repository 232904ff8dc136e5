-- Per upper-cased place path: raw spellings of its last part, feed-prefixed source ids, and feeds using it.
WITH place_rows AS (
    SELECT 'online' AS feed, province, town, district, province_id, town_id, district_id FROM online_feed
    UNION ALL
    SELECT 'offline', province, town, district, province_id, town_id, district_id FROM offline_feed
), levels AS (
    SELECT 'province' AS level, upper(province) AS place_path, province AS spelling,
           feed || ':' || coalesce(province_id, '') AS src_id, feed
    FROM place_rows WHERE province IS NOT NULL
    UNION ALL
    SELECT 'town', coalesce(upper(province), 'n. a.') || ' / ' || upper(town), town,
           feed || ':' || coalesce(province_id, '') || '_' || coalesce(town_id, ''), feed
    FROM place_rows WHERE town IS NOT NULL
    UNION ALL
    SELECT 'district', coalesce(upper(province), 'n. a.') || ' / ' || coalesce(upper(town), 'n. a.') || ' / ' || upper(district),
           district, feed || ':' || coalesce(province_id, '') || '_' || coalesce(town_id, '') || '_' || coalesce(district_id, ''),
           feed
    FROM place_rows WHERE district IS NOT NULL
)
SELECT level, place_path, list_sort(list_distinct(list(spelling))) AS spellings,
       list_sort(list_distinct(list(src_id))) AS src_ids, CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds
FROM levels GROUP BY 1, 2
