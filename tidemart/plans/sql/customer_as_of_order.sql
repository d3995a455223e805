WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
seen AS (
    SELECT *, CAST(CAST(updated_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS run_at,
           row_number() OVER (PARTITION BY customer_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) AS rn
    FROM shoppers),
states AS (
    SELECT customer_id, first_name, last_name, email, country, run_at,
           lag(email) OVER w AS prev_email, lag(country) OVER w AS prev_country, row_number() OVER w AS n
    FROM seen WHERE rn = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY run_at)),
history AS (
    SELECT customer_id, first_name, last_name, email, country, run_at AS valid_from,
           coalesce(lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at), TIMESTAMP '9999-12-31') AS valid_to
    FROM states
    WHERE n = 1 OR email IS DISTINCT FROM prev_email OR country IS DISTINCT FROM prev_country)
SELECT o.order_id, o.customer_id, o.order_date, h.country, h.email
FROM orders o LEFT JOIN history h ON o.customer_id = h.customer_id
 AND h.valid_from <= CAST(o.order_date AS TIMESTAMP) AND CAST(o.order_date AS TIMESTAMP) < h.valid_to
