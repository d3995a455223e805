WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM (
        SELECT * FROM orderitems QUALIFY row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) = 1)),
orders AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM pairs)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together, orders_together / orders AS share
FROM ranked JOIN orders USING (product_id) WHERE rank <= 5
