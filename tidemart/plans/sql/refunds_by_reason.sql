WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
returns AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN orders o ON r.order_id = o.order_id),
cleaned AS (
    SELECT *, CASE WHEN reason IS NULL THEN 'unknown'
                   WHEN starts_with(lower(trim(reason)), 'other:') THEN 'other'
                   ELSE lower(trim(reason)) END AS clean_reason
    FROM returns)
SELECT clean_reason AS reason, count(*) AS returns, CAST(coalesce(sum(amount_refunded), 0) AS DECIMAL(26,2)) AS refunded,
       avg(CAST(days_to_return AS DOUBLE)) AS avg_days_to_return
FROM cleaned GROUP BY 1
