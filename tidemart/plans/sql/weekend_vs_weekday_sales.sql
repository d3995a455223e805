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
cal AS (
    SELECT CAST(d AS DATE) AS date_day, dayofweek(d) IN (0, 6) AS is_weekend, CAST(year(d) AS INTEGER) AS year
    FROM range(DATE '2016-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d))
SELECT cal.year, cal.is_weekend, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(sum(f.discounted_subtotal) AS DECIMAL(26,2)) AS revenue,
       CASE WHEN CAST(count(DISTINCT f.order_id) AS DOUBLE) != 0 THEN CAST(sum(f.discounted_subtotal) AS DOUBLE) / CAST(count(DISTINCT f.order_id) AS DOUBLE) END AS revenue_per_order
FROM fact f LEFT JOIN cal ON f.order_date = cal.date_day
GROUP BY cal.year, cal.is_weekend
