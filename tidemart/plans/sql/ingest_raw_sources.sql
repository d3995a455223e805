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
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, (SELECT count(*) FROM b_shop_orders) AS rows_kept
UNION ALL SELECT 'orderitems' AS table_name, (SELECT count(*) FROM orderitems) AS rows_read, (SELECT count(*) FROM b_orderitems) AS rows_kept
UNION ALL SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read, (SELECT count(*) FROM b_shoppers) AS rows_kept
UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM b_products) AS rows_kept
UNION ALL SELECT 'product_subcategories' AS table_name, (SELECT count(*) FROM product_subcategories) AS rows_read, (SELECT count(*) FROM b_product_subcategories) AS rows_kept
UNION ALL SELECT 'product_suppliers' AS table_name, (SELECT count(*) FROM product_suppliers) AS rows_read, (SELECT count(*) FROM b_product_suppliers) AS rows_kept
UNION ALL SELECT 'payment_methods' AS table_name, (SELECT count(*) FROM payment_methods) AS rows_read, (SELECT count(*) FROM b_payment_methods) AS rows_kept
UNION ALL SELECT 'marketing_campaigns' AS table_name, (SELECT count(*) FROM marketing_campaigns) AS rows_read, (SELECT count(*) FROM b_marketing_campaigns) AS rows_kept
UNION ALL SELECT 'campaign_subcategories' AS table_name, (SELECT count(*) FROM campaign_subcategories) AS rows_read, (SELECT count(*) FROM b_campaign_subcategories) AS rows_kept
UNION ALL SELECT 'product_returns' AS table_name, (SELECT count(*) FROM product_returns) AS rows_read, (SELECT count(*) FROM b_product_returns) AS rows_kept
UNION ALL SELECT 'product_ratings' AS table_name, (SELECT count(*) FROM product_ratings) AS rows_read, (SELECT count(*) FROM b_product_ratings) AS rows_kept
UNION ALL SELECT 'country_regions' AS table_name, (SELECT count(*) FROM country_regions) AS rows_read, (SELECT count(*) FROM b_country_regions) AS rows_kept
