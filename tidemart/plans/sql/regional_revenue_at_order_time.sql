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
seen AS (
    SELECT customer_id, email, country, CAST(CAST(updated_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS run_at,
           row_number() OVER (PARTITION BY customer_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) AS rn
    FROM shoppers),
states AS (
    SELECT customer_id, email, country, run_at,
           lag(email) OVER w AS prev_email, lag(country) OVER w AS prev_country, row_number() OVER w AS n
    FROM seen WHERE rn = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY run_at)),
history AS (
    SELECT customer_id, country, run_at AS valid_from,
           coalesce(lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at), TIMESTAMP '9999-12-31') AS valid_to
    FROM states
    WHERE n = 1 OR email IS DISTINCT FROM prev_email OR country IS DISTINCT FROM prev_country),
as_of AS (
    SELECT o.order_id, h.country FROM orders o
    LEFT JOIN history h ON o.customer_id = h.customer_id
     AND h.valid_from <= CAST(o.order_date AS TIMESTAMP) AND CAST(o.order_date AS TIMESTAMP) < h.valid_to)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, g.region, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(coalesce(sum(f.discounted_subtotal), 0) AS DECIMAL(26,2)) AS revenue
FROM fact f LEFT JOIN as_of a ON f.order_id = a.order_id LEFT JOIN country_regions g ON a.country = g.country
GROUP BY 1, 2
