-- One row per day from 1 January of the first sale year to 31 December of the last.
WITH days AS (
    SELECT CAST(sales_date AS DATE) AS d FROM online_feed UNION ALL SELECT CAST(sales_date AS DATE) FROM offline_feed
), bounds AS (
    SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM days
), series AS (
    SELECT CAST(x AS DATE) AS d FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(x)
)
SELECT d AS date_id, CAST(dayofyear(d) AS INTEGER) AS day_of_year_number, CAST(day(d) AS INTEGER) AS day_of_month_number,
       CAST(isodow(d) AS INTEGER) AS day_of_week_number, upper(dayname(d)) AS day_name, isodow(d) >= 6 AS weekend_flag,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year_number, CAST(month(d) AS INTEGER) AS month_value,
       upper(monthname(d)) AS month_name, strftime(d, '%Y-%m') AS year_month, CAST(quarter(d) AS INTEGER) AS quarter_value,
       CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS year_quarter, CAST(year(d) AS INTEGER) AS year_value
FROM series
