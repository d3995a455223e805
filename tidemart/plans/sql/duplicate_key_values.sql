WITH b_shop_orders AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) AS rn FROM shop_orders) WHERE rn = 1),
b_orderitems AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) AS rn FROM orderitems) WHERE rn = 1),
b_shoppers AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers) WHERE rn = 1),
b_products AS (SELECT DISTINCT * FROM products),
b_product_subcategories AS (SELECT * FROM product_subcategories),
b_product_suppliers AS (SELECT * FROM product_suppliers),
b_payment_methods AS (SELECT * FROM payment_methods),
b_marketing_campaigns AS (SELECT * FROM marketing_campaigns),
b_campaign_subcategories AS (SELECT * FROM campaign_subcategories),
b_product_returns AS (SELECT DISTINCT * FROM product_returns),
b_product_ratings AS (SELECT DISTINCT * FROM product_ratings),
b_country_regions AS (SELECT * FROM country_regions)
SELECT 'shop_orders' AS table_name, 'order_id_surrogate' AS column_name, CAST(order_id_surrogate AS VARCHAR) AS value, count(*) AS occurrences FROM b_shop_orders WHERE order_id_surrogate IS NOT NULL GROUP BY order_id_surrogate HAVING count(*) > 1
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'orderitems' AS table_name, 'orderitem_id' AS column_name, CAST(orderitem_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_orderitems WHERE orderitem_id IS NOT NULL GROUP BY orderitem_id HAVING count(*) > 1
UNION ALL SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'shoppers' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM b_shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'product_subcategories' AS table_name, 'subcategory_id' AS column_name, CAST(subcategory_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_product_subcategories WHERE subcategory_id IS NOT NULL GROUP BY subcategory_id HAVING count(*) > 1
UNION ALL SELECT 'product_suppliers' AS table_name, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_product_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'product_suppliers' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM b_product_suppliers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'payment_methods' AS table_name, 'payment_method_id' AS column_name, CAST(payment_method_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_payment_methods WHERE payment_method_id IS NOT NULL GROUP BY payment_method_id HAVING count(*) > 1
UNION ALL SELECT 'payment_methods' AS table_name, 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS value, count(*) AS occurrences FROM b_payment_methods WHERE payment_method IS NOT NULL GROUP BY payment_method HAVING count(*) > 1
UNION ALL SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS column_name, CAST(campaign_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_marketing_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
UNION ALL SELECT 'marketing_campaigns' AS table_name, 'campaign_name' AS column_name, CAST(campaign_name AS VARCHAR) AS value, count(*) AS occurrences FROM b_marketing_campaigns WHERE campaign_name IS NOT NULL GROUP BY campaign_name HAVING count(*) > 1
UNION ALL SELECT 'campaign_subcategories' AS table_name, 'campaign_product_subcategory_id' AS column_name, CAST(campaign_product_subcategory_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_campaign_subcategories WHERE campaign_product_subcategory_id IS NOT NULL GROUP BY campaign_product_subcategory_id HAVING count(*) > 1
UNION ALL SELECT 'product_returns' AS table_name, 'return_id' AS column_name, CAST(return_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_product_returns WHERE return_id IS NOT NULL GROUP BY return_id HAVING count(*) > 1
UNION ALL SELECT 'product_ratings' AS table_name, 'customerproductrating_id' AS column_name, CAST(customerproductrating_id AS VARCHAR) AS value, count(*) AS occurrences FROM b_product_ratings WHERE customerproductrating_id IS NOT NULL GROUP BY customerproductrating_id HAVING count(*) > 1
