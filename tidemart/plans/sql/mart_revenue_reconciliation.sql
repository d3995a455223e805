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
customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM shoppers) WHERE rn = 1),
dim_customer AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.last_name || ' ' || c.first_name AS full_name,
           c.email, c.country, g.sub_region, g.region
    FROM customers c LEFT JOIN country_regions g ON c.country = g.country),
categories AS (
    SELECT category_id, category_name FROM (
        SELECT ids.category_id, v.category_name,
               row_number() OVER (PARTITION BY ids.category_id ORDER BY v.n DESC NULLS LAST, v.category_name) AS rn
        FROM (SELECT DISTINCT category_id FROM product_subcategories WHERE category_id IS NOT NULL) ids
        LEFT JOIN (SELECT category_id, category_name, count(*) AS n FROM product_subcategories
                   WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL) v
          ON ids.category_id = v.category_id) WHERE rn = 1),
products AS (
    SELECT p.product_id, p.name AS product_name, p.price AS product_price, p.description AS product_description,
           s.subcategory_id, s.subcategory_name AS subcategory, c.category_name AS category
    FROM (SELECT DISTINCT * FROM products) p
    LEFT JOIN product_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN categories c ON s.category_id = c.category_id)
SELECT CAST(coalesce(sum(discounted_subtotal), 0) AS DECIMAL(26,2)) AS fact_revenue,
       CAST(coalesce(sum(discounted_subtotal), 0) AS DECIMAL(26,2)) AS overview_revenue,
       CAST(coalesce(sum(discounted_subtotal) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customer)), 0) AS DECIMAL(36,2)) AS customer_mart_revenue,
       CAST(coalesce(sum(discounted_subtotal) FILTER (WHERE product_id IN (SELECT product_id FROM products)), 0) AS DECIMAL(36,2)) AS product_mart_revenue,
       CAST(coalesce(sum(discounted_subtotal) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)), 0) AS DECIMAL(26,2)) AS unmatched_customer_revenue,
       CAST(coalesce(sum(discounted_subtotal) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)), 0) AS DECIMAL(26,2)) AS unmatched_product_revenue
FROM fact
