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
b_country_regions AS (SELECT * FROM country_regions),
c AS (
    SELECT 'shop_orders' AS table_name, 'order_id_surrogate' AS column_name, count(*) FILTER (WHERE order_id_surrogate IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'payment_method_id' AS column_name, count(*) FILTER (WHERE payment_method_id IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM b_shop_orders
    UNION ALL SELECT 'orderitems' AS table_name, 'orderitem_id' AS column_name, count(*) FILTER (WHERE orderitem_id IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'subtotal' AS column_name, count(*) FILTER (WHERE subtotal IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'orderitems' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM b_orderitems
    UNION ALL SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_rows FROM b_shoppers
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM b_products
    UNION ALL SELECT 'products' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows FROM b_products
    UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM b_products
    UNION ALL SELECT 'products' AS table_name, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS null_rows FROM b_products
    UNION ALL SELECT 'products' AS table_name, 'subcategory_id' AS column_name, count(*) FILTER (WHERE subcategory_id IS NULL) AS null_rows FROM b_products
    UNION ALL SELECT 'product_subcategories' AS table_name, 'subcategory_id' AS column_name, count(*) FILTER (WHERE subcategory_id IS NULL) AS null_rows FROM b_product_subcategories
    UNION ALL SELECT 'product_subcategories' AS table_name, 'subcategory_name' AS column_name, count(*) FILTER (WHERE subcategory_name IS NULL) AS null_rows FROM b_product_subcategories
    UNION ALL SELECT 'product_subcategories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_rows FROM b_product_subcategories
    UNION ALL SELECT 'product_subcategories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS null_rows FROM b_product_subcategories
    UNION ALL SELECT 'product_suppliers' AS table_name, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows FROM b_product_suppliers
    UNION ALL SELECT 'product_suppliers' AS table_name, 'supplier_name' AS column_name, count(*) FILTER (WHERE supplier_name IS NULL) AS null_rows FROM b_product_suppliers
    UNION ALL SELECT 'product_suppliers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM b_product_suppliers
    UNION ALL SELECT 'payment_methods' AS table_name, 'payment_method_id' AS column_name, count(*) FILTER (WHERE payment_method_id IS NULL) AS null_rows FROM b_payment_methods
    UNION ALL SELECT 'payment_methods' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_rows FROM b_payment_methods
    UNION ALL SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS column_name, count(*) FILTER (WHERE campaign_id IS NULL) AS null_rows FROM b_marketing_campaigns
    UNION ALL SELECT 'marketing_campaigns' AS table_name, 'campaign_name' AS column_name, count(*) FILTER (WHERE campaign_name IS NULL) AS null_rows FROM b_marketing_campaigns
    UNION ALL SELECT 'marketing_campaigns' AS table_name, 'offer_week' AS column_name, count(*) FILTER (WHERE offer_week IS NULL) AS null_rows FROM b_marketing_campaigns
    UNION ALL SELECT 'campaign_subcategories' AS table_name, 'campaign_product_subcategory_id' AS column_name, count(*) FILTER (WHERE campaign_product_subcategory_id IS NULL) AS null_rows FROM b_campaign_subcategories
    UNION ALL SELECT 'campaign_subcategories' AS table_name, 'campaign_id' AS column_name, count(*) FILTER (WHERE campaign_id IS NULL) AS null_rows FROM b_campaign_subcategories
    UNION ALL SELECT 'campaign_subcategories' AS table_name, 'subcategory_id' AS column_name, count(*) FILTER (WHERE subcategory_id IS NULL) AS null_rows FROM b_campaign_subcategories
    UNION ALL SELECT 'campaign_subcategories' AS table_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows FROM b_campaign_subcategories
    UNION ALL SELECT 'product_returns' AS table_name, 'return_id' AS column_name, count(*) FILTER (WHERE return_id IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'return_date' AS column_name, count(*) FILTER (WHERE return_date IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'reason' AS column_name, count(*) FILTER (WHERE reason IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'amount_refunded' AS column_name, count(*) FILTER (WHERE amount_refunded IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_returns' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM b_product_returns
    UNION ALL SELECT 'product_ratings' AS table_name, 'customerproductrating_id' AS column_name, count(*) FILTER (WHERE customerproductrating_id IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'ratings' AS column_name, count(*) FILTER (WHERE ratings IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'review' AS column_name, count(*) FILTER (WHERE review IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'sentiment' AS column_name, count(*) FILTER (WHERE sentiment IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'product_ratings' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM b_product_ratings
    UNION ALL SELECT 'country_regions' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM b_country_regions
    UNION ALL SELECT 'country_regions' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_rows FROM b_country_regions
    UNION ALL SELECT 'country_regions' AS table_name, 'sub_region' AS column_name, count(*) FILTER (WHERE sub_region IS NULL) AS null_rows FROM b_country_regions
    UNION ALL SELECT 'country_regions' AS table_name, 'iso_code' AS column_name, count(*) FILTER (WHERE iso_code IS NULL) AS null_rows FROM b_country_regions)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM c
