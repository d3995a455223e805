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
sales AS (
    SELECT supplier_id, count(DISTINCT order_id) AS orders, count(*) AS items, sum(quantity) AS units,
           sum(discounted_subtotal) AS revenue, count(DISTINCT product_id) AS products
    FROM fact GROUP BY supplier_id)
SELECT s.supplier_id, s.supplier_name, coalesce(x.orders, 0) AS orders, coalesce(x.items, 0) AS items,
       CAST(coalesce(x.units, 0) AS BIGINT) AS units, CAST(coalesce(x.revenue, 0) AS DECIMAL(26,2)) AS revenue,
       coalesce(x.products, 0) AS products
FROM product_suppliers s LEFT JOIN sales x ON s.supplier_id = x.supplier_id
