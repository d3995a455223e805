WITH daily AS (
    SELECT *, CAST(CAST(updated_at AS DATE) + 1 AS TIMESTAMP) AS run FROM shoppers WHERE updated_at < TIMESTAMP '2016-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) = 1),
opened AS (
    SELECT * FROM daily
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run) = 1
         OR (email, country) IS DISTINCT FROM (lag(email) OVER (PARTITION BY customer_id ORDER BY run), lag(country) OVER (PARTITION BY customer_id ORDER BY run))),
history AS (
    SELECT customer_id, first_name, last_name, email, country, run AS valid_from,
           coalesce(lead(run) OVER (PARTITION BY customer_id ORDER BY run), TIMESTAMP '9999-12-31') AS valid_to FROM opened),
extract_rows AS (
    SELECT * FROM shoppers WHERE updated_at >= TIMESTAMP '2016-01-01' AND updated_at < TIMESTAMP '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
changed AS (
    SELECT e.* FROM extract_rows e LEFT JOIN history h ON h.customer_id = e.customer_id AND h.valid_to = TIMESTAMP '9999-12-31'
    WHERE h.customer_id IS NULL OR h.email IS DISTINCT FROM e.email OR h.country IS DISTINCT FROM e.country)
SELECT customer_id, first_name, last_name, email, country, valid_from,
       CASE WHEN valid_to = TIMESTAMP '9999-12-31' AND customer_id IN (SELECT customer_id FROM changed) THEN TIMESTAMP '2024-06-01' ELSE valid_to END AS valid_to
FROM history
UNION ALL
SELECT customer_id, first_name, last_name, email, country, TIMESTAMP '2024-06-01', TIMESTAMP '9999-12-31' FROM changed
