SELECT 'payment_methods' AS table_name, 'payment_method' AS column_name, payment_method AS value, count(*) AS rows
FROM payment_methods WHERE payment_method NOT IN ('cash', 'credit card', 'debit card', 'net banking', 'upi') GROUP BY 3
UNION ALL
SELECT 'product_ratings', 'sentiment', sentiment, count(*)
FROM (SELECT DISTINCT ON (customerproductrating_id) * FROM product_ratings)
WHERE sentiment NOT IN ('good', 'bad') GROUP BY 3
