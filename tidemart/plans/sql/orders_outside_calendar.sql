WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1)
SELECT order_id, order_date,
       CASE WHEN order_date IS NULL THEN 'null_date' WHEN order_date < DATE '2016-01-01' THEN 'before_calendar'
            ELSE 'after_calendar' END AS reason
FROM orders WHERE order_date IS NULL OR order_date < DATE '2016-01-01' OR order_date > DATE '2023-12-31'
