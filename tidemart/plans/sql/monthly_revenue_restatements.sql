WITH runs AS (SELECT range AS known_at FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2026-01-02', INTERVAL 1 MONTH)),
items AS (
    SELECT known_at, order_id, subtotal, discount
    FROM runs JOIN orderitems i ON i.ingested_at < known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, orderitem_id ORDER BY ingested_at DESC) = 1),
orders AS (
    SELECT known_at, order_id, order_date
    FROM runs JOIN shop_orders o ON o.ingested_at < known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) = 1),
fact AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, known_at, count(*) AS items,
           coalesce(sum(CAST(subtotal * (1 - discount) AS DECIMAL(16,2))), 0) AS revenue
    FROM items JOIN orders USING (known_at, order_id) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT f.order_month, f.known_at, f.items, CAST(f.revenue AS DECIMAL(26,2)) AS revenue,
       CAST(f.revenue - coalesce(p.revenue, 0) AS DECIMAL(27,2)) AS revenue_change
FROM fact f LEFT JOIN fact p ON p.order_month = f.order_month AND p.known_at = f.known_at - INTERVAL 1 MONTH
