WITH orders1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders WHERE ingested_at < TIMESTAMP '2022-01-01') WHERE rn = 1),
run1 AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns WHERE ingested_at < TIMESTAMP '2022-01-01') r
    LEFT JOIN orders1 o ON r.order_id = o.order_id),
orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
returns AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN orders o ON r.order_id = o.order_id),
fresh AS (SELECT * FROM returns WHERE return_date > (SELECT max(return_date) FROM run1))
SELECT * FROM run1 WHERE return_id NOT IN (SELECT return_id FROM fresh)
UNION ALL SELECT * FROM fresh
