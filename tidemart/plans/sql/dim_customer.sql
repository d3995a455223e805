WITH customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM shoppers) WHERE rn = 1),
dim_customer AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.last_name || ' ' || c.first_name AS full_name,
           c.email, c.country, g.sub_region, g.region
    FROM customers c LEFT JOIN country_regions g ON c.country = g.country)
SELECT *, DATE '2024-06-01' AS run_at FROM dim_customer
