-- The largest non-NULL mark per (source, target, procedure) of the mark log.
SELECT source_table_name, target_table_name, procedure_name, max(latest_load_ts) AS latest_load_ts
FROM load_marks GROUP BY 1, 2, 3
