WITH customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM shoppers) WHERE rn = 1),
keys AS (SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS k, min(country) AS m, count(*) AS n FROM country_regions GROUP BY 1)
SELECT c.country, count(*) AS customers, CASE WHEN max(k.n) = 1 THEN max(k.m) END AS cleanup_match
FROM customers c LEFT JOIN keys k ON lower(regexp_replace(c.country, '^\s+|\s+$', '', 'g')) = k.k
WHERE c.country IS NULL OR c.country NOT IN (SELECT country FROM country_regions)
GROUP BY c.country
