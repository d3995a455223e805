WITH seen AS (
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
    WHERE n = 1 OR email IS DISTINCT FROM prev_email OR country IS DISTINCT FROM prev_country),
pairs AS (SELECT valid_from, lag(country) OVER w AS from_country, country AS to_country, row_number() OVER w AS n
          FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT CAST(year(valid_from) AS INTEGER) AS year, from_country, to_country, count(*) AS moves
FROM pairs WHERE n > 1 AND from_country IS DISTINCT FROM to_country GROUP BY 1, 2, 3
