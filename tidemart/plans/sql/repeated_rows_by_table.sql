SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id_surrogate FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id_surrogate HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'orderitems' AS table_name, (SELECT count(*) FROM orderitems) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM orderitems)) AS distinct_rows,
       (SELECT count(*) FROM orderitems) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orderitems)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT orderitem_id FROM (SELECT DISTINCT * FROM orderitems) GROUP BY orderitem_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS distinct_rows,
       (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shoppers) GROUP BY customer_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'product_subcategories' AS table_name, (SELECT count(*) FROM product_subcategories) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_subcategories)) AS distinct_rows,
       (SELECT count(*) FROM product_subcategories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_subcategories)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT subcategory_id FROM (SELECT DISTINCT * FROM product_subcategories) GROUP BY subcategory_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'product_suppliers' AS table_name, (SELECT count(*) FROM product_suppliers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_suppliers)) AS distinct_rows,
       (SELECT count(*) FROM product_suppliers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_suppliers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT supplier_id FROM (SELECT DISTINCT * FROM product_suppliers) GROUP BY supplier_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'payment_methods' AS table_name, (SELECT count(*) FROM payment_methods) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_methods)) AS distinct_rows,
       (SELECT count(*) FROM payment_methods) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_methods)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT payment_method_id FROM (SELECT DISTINCT * FROM payment_methods) GROUP BY payment_method_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'marketing_campaigns' AS table_name, (SELECT count(*) FROM marketing_campaigns) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS distinct_rows,
       (SELECT count(*) FROM marketing_campaigns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT campaign_id FROM (SELECT DISTINCT * FROM marketing_campaigns) GROUP BY campaign_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'campaign_subcategories' AS table_name, (SELECT count(*) FROM campaign_subcategories) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_subcategories)) AS distinct_rows,
       (SELECT count(*) FROM campaign_subcategories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_subcategories)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT campaign_product_subcategory_id FROM (SELECT DISTINCT * FROM campaign_subcategories) GROUP BY campaign_product_subcategory_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'product_returns' AS table_name, (SELECT count(*) FROM product_returns) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_returns)) AS distinct_rows,
       (SELECT count(*) FROM product_returns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_returns)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT return_id FROM (SELECT DISTINCT * FROM product_returns) GROUP BY return_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'product_ratings' AS table_name, (SELECT count(*) FROM product_ratings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_ratings)) AS distinct_rows,
       (SELECT count(*) FROM product_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_ratings)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customerproductrating_id FROM (SELECT DISTINCT * FROM product_ratings) GROUP BY customerproductrating_id HAVING count(*) >= 2)) AS versioned_ids
UNION ALL
SELECT 'country_regions' AS table_name, (SELECT count(*) FROM country_regions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM country_regions)) AS distinct_rows,
       (SELECT count(*) FROM country_regions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_regions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT country FROM (SELECT DISTINCT * FROM country_regions) GROUP BY country HAVING count(*) >= 2)) AS versioned_ids
