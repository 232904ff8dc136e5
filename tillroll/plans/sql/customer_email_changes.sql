-- Online client ids seen with more than one email, the sorted emails, and the email of the earliest line.
WITH lines AS (SELECT * EXCLUDE (file_name, arrived_at), min(arrived_at) AS refresh_dt FROM online_feed GROUP BY ALL)
SELECT client_id, list_sort(list_distinct(list(email) FILTER (WHERE email IS NOT NULL))) AS emails,
       arg_min(email, (refresh_dt, sales_date IS NULL, sales_date, id IS NULL, id, email)) FILTER (WHERE email IS NOT NULL)
           AS first_email,
       CAST(count(*) AS BIGINT) AS n_lines
FROM lines WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(DISTINCT email) > 1
