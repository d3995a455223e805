WITH orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn
        FROM shop_orders) WHERE rn = 1),
items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) AS rn
        FROM orderitems) WHERE rn = 1),
customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM shoppers) WHERE rn = 1),
prods AS (SELECT DISTINCT * FROM products),
rets AS (SELECT DISTINCT * FROM product_returns),
rats AS (SELECT DISTINCT * FROM product_ratings),
pairs AS (
    SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, customer_id AS value FROM orders WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 'shop_orders', 'campaign_id', campaign_id FROM orders WHERE campaign_id NOT IN (SELECT campaign_id FROM marketing_campaigns)
    UNION ALL SELECT 'shop_orders', 'payment_method_id', payment_method_id FROM orders WHERE payment_method_id NOT IN (SELECT payment_method_id FROM payment_methods)
    UNION ALL SELECT 'orderitems', 'order_id', order_id FROM items WHERE order_id NOT IN (SELECT order_id FROM orders)
    UNION ALL SELECT 'orderitems', 'product_id', product_id FROM items WHERE product_id NOT IN (SELECT product_id FROM prods)
    UNION ALL SELECT 'orderitems', 'supplier_id', supplier_id FROM items WHERE supplier_id NOT IN (SELECT supplier_id FROM product_suppliers)
    UNION ALL SELECT 'products', 'subcategory_id', subcategory_id FROM prods WHERE subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories)
    UNION ALL SELECT 'product_returns', 'order_id', order_id FROM rets WHERE order_id NOT IN (SELECT order_id FROM orders)
    UNION ALL SELECT 'product_returns', 'product_id', product_id FROM rets WHERE product_id NOT IN (SELECT product_id FROM prods)
    UNION ALL SELECT 'product_ratings', 'customer_id', customer_id FROM rats WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 'product_ratings', 'product_id', product_id FROM rats WHERE product_id NOT IN (SELECT product_id FROM prods)
    UNION ALL SELECT 'campaign_subcategories', 'campaign_id', campaign_id FROM campaign_subcategories WHERE campaign_id NOT IN (SELECT campaign_id FROM marketing_campaigns)
    UNION ALL SELECT 'campaign_subcategories', 'subcategory_id', subcategory_id FROM campaign_subcategories WHERE subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories))
SELECT child_table, child_column, CAST(value AS BIGINT) AS value, count(*) AS rows FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2, 3
