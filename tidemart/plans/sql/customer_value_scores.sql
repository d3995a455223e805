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
customers_of AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS total_orders,
           CAST(coalesce(sum(discounted_subtotal), 0) AS DECIMAL(26,2)) AS total_revenue
    FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers_of
