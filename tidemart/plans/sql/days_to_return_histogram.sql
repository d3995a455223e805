WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
returns AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN orders o ON r.order_id = o.order_id),
b AS (
    SELECT CASE WHEN days_to_return IS NULL THEN 'unknown' WHEN days_to_return < 0 THEN 'negative'
                WHEN days_to_return <= 7 THEN '0-7' WHEN days_to_return <= 14 THEN '8-14'
                WHEN days_to_return <= 30 THEN '15-30' WHEN days_to_return <= 60 THEN '31-60' ELSE 'over_60' END AS bucket
    FROM returns),
names AS (SELECT * FROM (VALUES ('negative'), ('0-7'), ('8-14'), ('15-30'), ('31-60'), ('over_60'), ('unknown')) t(bucket))
SELECT n.bucket, count(b.bucket) AS returns, CASE WHEN CAST((SELECT count(*) FROM returns) AS DOUBLE) != 0 THEN CAST(count(b.bucket) AS DOUBLE) / CAST((SELECT count(*) FROM returns) AS DOUBLE) END AS share
FROM names n LEFT JOIN b USING (bucket) GROUP BY n.bucket
