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
s AS (
    SELECT c.campaign_id,
           count(f.orderitem_id) FILTER (WHERE weekofyear(f.order_date) = c.offer_week) AS on_items,
           count(f.orderitem_id) FILTER (WHERE c.offer_week IS NULL OR weekofyear(f.order_date) != c.offer_week) AS off_items,
           coalesce(sum(f.discounted_subtotal) FILTER (WHERE weekofyear(f.order_date) = c.offer_week), 0) AS on_rev,
           coalesce(sum(f.discounted_subtotal) FILTER (WHERE c.offer_week IS NULL OR weekofyear(f.order_date) != c.offer_week), 0) AS off_rev
    FROM marketing_campaigns c LEFT JOIN fact f ON f.campaign_id = c.campaign_id AND f.order_date IS NOT NULL
    GROUP BY c.campaign_id)
SELECT c.campaign_id, c.campaign_name, c.offer_week, s.on_items AS offer_week_items, s.off_items AS other_week_items,
       CAST(s.on_rev AS DECIMAL(26,2)) AS offer_week_revenue, CAST(s.off_rev AS DECIMAL(26,2)) AS other_week_revenue,
       CASE WHEN CAST(s.on_rev + s.off_rev AS DOUBLE) != 0 THEN CAST(s.on_rev AS DOUBLE) / CAST(s.on_rev + s.off_rev AS DOUBLE) END AS offer_week_share
FROM marketing_campaigns c JOIN s USING (campaign_id)
