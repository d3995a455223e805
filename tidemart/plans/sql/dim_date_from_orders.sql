WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(order_date) FROM orders),
                                                (SELECT max(order_date) FROM orders) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT d AS date_day, CAST(dayofweek(d) AS INTEGER) AS day_of_week_number, strftime(d, '%a') AS day_of_week_name,
       CAST(day(d) AS INTEGER) AS day_of_month, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(date_trunc('week', d) AS DATE) AS week_start_date, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name, CAST(year(d) AS INTEGER) AS year
FROM days
