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
marked AS (
    SELECT customer_id, valid_to = TIMESTAMP '9999-12-31' AS is_open, valid_from >= valid_to AS is_empty,
           coalesce(lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from, valid_to) != valid_from, false) AS broken
    FROM history)
SELECT customer_id, count(*) FILTER (WHERE is_open) AS open_rows, count(*) FILTER (WHERE is_empty) AS empty_intervals,
       count(*) FILTER (WHERE broken) AS broken_links
FROM marked GROUP BY customer_id
HAVING count(*) FILTER (WHERE is_open) != 1 OR count(*) FILTER (WHERE is_empty) > 0 OR count(*) FILTER (WHERE broken) > 0
