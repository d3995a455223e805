WITH orders1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders WHERE ingested_at < TIMESTAMP '2022-01-01') WHERE rn = 1),
items1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) AS rn
        FROM orderitems WHERE ingested_at < TIMESTAMP '2022-01-01') WHERE rn = 1),
run1 AS (
    SELECT o.order_date, i.orderitem_id, i.order_id, o.customer_id, i.product_id, i.supplier_id,
           o.payment_method_id, o.campaign_id,
           CASE WHEN o.order_id IS NULL THEN NULL ELSE o.campaign_id IS NOT NULL END AS is_campaign_order,
           i.quantity, i.subtotal, i.discount, CAST(i.subtotal * (1 - i.discount) AS DECIMAL(16,2)) AS discounted_subtotal
    FROM items1 i LEFT JOIN orders1 o ON i.order_id = o.order_id),
orders AS (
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
fresh AS (SELECT * FROM fact WHERE order_date > (SELECT max(order_date) FROM run1))
SELECT * FROM run1 WHERE orderitem_id NOT IN (SELECT orderitem_id FROM fresh)
UNION ALL SELECT * FROM fresh
