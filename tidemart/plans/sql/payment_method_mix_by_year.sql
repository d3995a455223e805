WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, m.payment_method, count(*) AS orders
      FROM orders o LEFT JOIN payment_methods m ON o.payment_method_id = m.payment_method_id GROUP BY 1, 2)
SELECT year, payment_method, orders, orders / CAST(sum(orders) OVER (PARTITION BY year) AS DOUBLE) AS share FROM g
