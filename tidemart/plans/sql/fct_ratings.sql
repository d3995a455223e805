WITH ratings AS (
    SELECT DISTINCT customerproductrating_id, customer_id, product_id, ratings,
           CASE WHEN ratings >= 4 THEN 'high' WHEN ratings >= 3 THEN 'medium' ELSE 'low' END AS rating_tier,
           review, sentiment
    FROM product_ratings)
SELECT * FROM ratings
