WITH ratings AS (
    SELECT DISTINCT customerproductrating_id, customer_id, product_id, ratings,
           CASE WHEN ratings >= 4 THEN 'high' WHEN ratings >= 3 THEN 'medium' ELSE 'low' END AS rating_tier,
           review, sentiment
    FROM product_ratings),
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
SELECT p.category, count(*) AS reviews, CAST(CASE WHEN count(r.ratings) > 0 THEN ((20 * CAST(sum(r.ratings * 10) AS BIGINT) + count(r.ratings)) // (2 * count(r.ratings))) * 0.01 END AS DECIMAL(3,2)) AS avg_rating,
       count(*) FILTER (WHERE r.rating_tier = 'high') AS high,
       count(*) FILTER (WHERE r.rating_tier = 'medium') AS medium,
       count(*) FILTER (WHERE r.rating_tier = 'low') AS low,
       CASE WHEN CAST(count(*) FILTER (WHERE r.sentiment IN ('good', 'bad')) AS DOUBLE) != 0 THEN CAST(count(*) FILTER (WHERE r.sentiment = 'good') AS DOUBLE) / CAST(count(*) FILTER (WHERE r.sentiment IN ('good', 'bad')) AS DOUBLE) END AS good_share
FROM ratings r LEFT JOIN products p ON r.product_id = p.product_id
GROUP BY p.category
