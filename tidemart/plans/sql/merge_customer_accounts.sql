WITH RECURSIVE orders AS (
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
returns AS (
    SELECT r.return_id, r.order_id, r.product_id, r.return_date, r.reason, r.amount_refunded,
           CAST(r.return_date - o.order_date AS INTEGER) AS days_to_return
    FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN orders o ON r.order_id = o.order_id),
ratings AS (
    SELECT DISTINCT customerproductrating_id, customer_id, product_id, ratings,
           CASE WHEN ratings >= 4 THEN 'high' WHEN ratings >= 3 THEN 'medium' ELSE 'low' END AS rating_tier,
           review, sentiment
    FROM product_ratings),
sales AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, count(orderitem_id) AS total_items,
           sum(discounted_subtotal) AS total_revenue, sum(subtotal - discounted_subtotal) AS total_discount_given
    FROM fact GROUP BY customer_id),
refunds AS (
    SELECT oc.customer_id, count(r.return_id) AS total_returns, sum(r.amount_refunded) AS total_refunded
    FROM returns r JOIN (SELECT DISTINCT order_id, customer_id FROM fact) oc ON r.order_id = oc.order_id
    GROUP BY oc.customer_id),
reviews AS (
    SELECT customer_id, CAST(CASE WHEN count(ratings) > 0 THEN ((20 * CAST(sum(ratings * 10) AS BIGINT) + count(ratings)) // (2 * count(ratings))) * 0.01 END AS DECIMAL(3,2)) AS avg_rating_given, count(customerproductrating_id) AS total_reviews
    FROM ratings GROUP BY customer_id),
mart AS (
SELECT d.customer_id, d.full_name, d.email, d.country, d.sub_region, d.region,
       coalesce(s.total_orders, 0) AS total_orders, coalesce(s.total_items, 0) AS total_items,
       CAST(coalesce(s.total_revenue, 0) AS DECIMAL(26,2)) AS total_revenue,
       CAST(coalesce(s.total_discount_given, 0) AS DECIMAL(27,2)) AS total_discount_given,
       CASE WHEN CAST(s.total_orders AS DOUBLE) != 0 THEN CAST(s.total_revenue AS DOUBLE) / CAST(s.total_orders AS DOUBLE) END AS avg_order_value,
       coalesce(r.total_returns, 0) AS total_returns, CAST(coalesce(r.total_refunded, 0) AS DECIMAL(26,2)) AS total_refunded,
       CASE WHEN CAST(s.total_items AS DOUBLE) != 0 THEN CAST(r.total_returns AS DOUBLE) / CAST(s.total_items AS DOUBLE) END AS return_rate,
       v.avg_rating_given, coalesce(v.total_reviews, 0) AS total_reviews
FROM dim_customer d
LEFT JOIN sales s ON d.customer_id = s.customer_id
LEFT JOIN refunds r ON d.customer_id = r.customer_id
LEFT JOIN reviews v ON d.customer_id = v.customer_id),
held AS (
    SELECT DISTINCT customer_id, lower(regexp_replace(translate(email, 'İΣ', 'iσ'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email FROM shoppers),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM held a JOIN held b ON a.email = b.email WHERE a.email <> ''),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM shoppers
    UNION
    SELECT r.customer_id, l.other FROM reach r JOIN links l ON r.other = l.customer_id),
persons AS (SELECT customer_id, min(other) AS person_id FROM reach GROUP BY customer_id)
SELECT person_id, count(*) AS accounts, CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(total_revenue) AS DECIMAL(36,2)) AS total_revenue, CAST(sum(total_refunded) AS DECIMAL(36,2)) AS total_refunded,
       CAST(sum(total_reviews) AS BIGINT) AS total_reviews
FROM persons JOIN mart USING (customer_id) GROUP BY person_id
