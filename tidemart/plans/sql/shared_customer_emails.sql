WITH customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM shoppers) WHERE rn = 1)
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized, count(DISTINCT customer_id) AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
