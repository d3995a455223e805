WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1)
SELECT order_id, amount, CAST(CAST(amount AS DECIMAL(19,0)) / 100 AS DECIMAL(16,2)) AS amount_dollars FROM orders
