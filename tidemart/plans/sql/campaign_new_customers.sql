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
orders_of AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM (
        SELECT customer_id, order_id, order_date, campaign_id, coalesce(sum(discounted_subtotal), 0) AS revenue
        FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)),
won AS (
    SELECT customer_id, max(n) AS orders, any_value(campaign_id) FILTER (n = 1) AS campaign_id,
           sum(revenue) FILTER (n = 1) AS first_revenue, coalesce(sum(revenue) FILTER (n > 1), 0) AS later
    FROM orders_of GROUP BY customer_id)
SELECT w.campaign_id, c.campaign_name, count(*) AS new_customers, count(*) FILTER (orders > 1) AS returning_customers,
       CAST(sum(first_revenue) AS DECIMAL(26,2)) AS first_order_revenue, CAST(sum(later) AS DECIMAL(26,2)) AS later_revenue
FROM won w LEFT JOIN marketing_campaigns c ON w.campaign_id = c.campaign_id GROUP BY ALL
