-- Online staging: one row per distinct line over the feed columns, stamped with its earliest arrival.
SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL
