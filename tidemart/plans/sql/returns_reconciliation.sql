WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) AS rn
        FROM orderitems) WHERE rn = 1),
fact AS (
    SELECT o.order_date, i.orderitem_id, i.order_id, o.customer_id, i.product_id, i.supplier_id,
           o.payment_method_id, o.campaign_id,
           CASE WHEN o.order_id IS NULL THEN NULL ELSE o.campaign_id IS NOT NULL END AS is_campaign_order,
           i.quantity, i.subtotal, i.discount,
           CAST(i.subtotal * (1 - i.discount) AS DECIMAL(16,2)) AS discounted_subtotal
    FROM items i LEFT JOIN orders o ON i.order_id = o.order_id),
returns AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN orders o ON r.order_id = o.order_id),
ret AS (SELECT order_id, product_id, count(*) AS returns, CAST(coalesce(sum(amount_refunded), 0) AS DECIMAL(26,2)) AS refunded
        FROM returns GROUP BY 1, 2),
sold AS (SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
                CAST(coalesce(sum(discounted_subtotal), 0) AS DECIMAL(26,2)) AS sold_value
         FROM fact GROUP BY 1, 2)
SELECT r.order_id, r.product_id, r.returns, r.refunded, s.units_sold, s.sold_value,
       CASE WHEN s.order_id IS NULL THEN 'no_sale' WHEN r.refunded > s.sold_value THEN 'over_refunded' ELSE 'ok' END AS status
FROM ret r LEFT JOIN sold s ON r.order_id = s.order_id AND r.product_id = s.product_id
