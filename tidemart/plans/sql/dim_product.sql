WITH categories AS (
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
SELECT *, DATE '2024-06-01' AS run_at FROM products
