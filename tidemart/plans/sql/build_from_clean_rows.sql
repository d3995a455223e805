WITH votes AS (
    SELECT category_id, category_name, count(*) AS n FROM product_subcategories
    WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL),
names AS (
    SELECT category_id, category_name FROM votes
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY n DESC, category_name) = 1),
own_names AS (SELECT * FROM names QUALIFY count(*) OVER (PARTITION BY category_name) = 1),
shoppers_1 AS (
    SELECT *, customer_id IS NULL
        OR first_name IS NULL
        OR last_name IS NULL
        OR email IS NULL
        OR country IS NULL
        OR updated_at IS NULL
        OR (customer_id IS NOT NULL AND count(*) OVER (PARTITION BY customer_id) > 1)
        OR (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1) AS failed
    FROM (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)),
shoppers_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed' ELSE 'kept' END AS outcome
    FROM shoppers_1),
product_subcategories_1 AS (
    SELECT *, subcategory_id IS NULL
        OR subcategory_name IS NULL
        OR category_id IS NULL
        OR category_name IS NULL
        OR (subcategory_id IS NOT NULL AND count(*) OVER (PARTITION BY subcategory_id) > 1)
        OR coalesce((category_id, category_name) NOT IN (SELECT (category_id, category_name) FROM own_names), true) AS failed
    FROM product_subcategories),
product_subcategories_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed' ELSE 'kept' END AS outcome
    FROM product_subcategories_1),
product_suppliers_1 AS (
    SELECT *, supplier_id IS NULL
        OR supplier_name IS NULL
        OR email IS NULL
        OR (supplier_id IS NOT NULL AND count(*) OVER (PARTITION BY supplier_id) > 1)
        OR (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1) AS failed
    FROM product_suppliers),
product_suppliers_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed' ELSE 'kept' END AS outcome
    FROM product_suppliers_1),
payment_methods_1 AS (
    SELECT *, payment_method_id IS NULL
        OR payment_method IS NULL
        OR (payment_method_id IS NOT NULL AND count(*) OVER (PARTITION BY payment_method_id) > 1)
        OR (payment_method IS NOT NULL AND count(*) OVER (PARTITION BY payment_method) > 1)
        OR coalesce(payment_method NOT IN ('cash', 'credit card', 'debit card', 'net banking', 'upi'), false) AS failed
    FROM payment_methods),
payment_methods_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed' ELSE 'kept' END AS outcome
    FROM payment_methods_1),
marketing_campaigns_1 AS (
    SELECT *, campaign_id IS NULL
        OR campaign_name IS NULL
        OR offer_week IS NULL
        OR (campaign_id IS NOT NULL AND count(*) OVER (PARTITION BY campaign_id) > 1)
        OR (campaign_name IS NOT NULL AND count(*) OVER (PARTITION BY campaign_name) > 1) AS failed
    FROM marketing_campaigns),
marketing_campaigns_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed' ELSE 'kept' END AS outcome
    FROM marketing_campaigns_1),
shop_orders_1 AS (
    SELECT *, order_id_surrogate IS NULL
        OR order_id IS NULL
        OR customer_id IS NULL
        OR order_date IS NULL
        OR amount IS NULL
        OR payment_method_id IS NULL
        OR ingested_at IS NULL
        OR (order_id_surrogate IS NOT NULL AND count(*) OVER (PARTITION BY order_id_surrogate) > 1)
        OR (order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1) AS failed
    FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_id_surrogate DESC) = 1)),
shop_orders_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers_2 WHERE outcome = 'kept'))
                     OR (campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM marketing_campaigns_2 WHERE outcome = 'kept'))
                     OR (payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_methods_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM shop_orders_1),
products_1 AS (
    SELECT *, product_id IS NULL
        OR name IS NULL
        OR price IS NULL
        OR description IS NULL
        OR subcategory_id IS NULL
        OR (product_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id) > 1) AS failed
    FROM (SELECT DISTINCT * FROM products)),
products_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM products_1),
campaign_subcategories_1 AS (
    SELECT *, campaign_product_subcategory_id IS NULL
        OR campaign_id IS NULL
        OR subcategory_id IS NULL
        OR discount IS NULL
        OR (campaign_product_subcategory_id IS NOT NULL AND count(*) OVER (PARTITION BY campaign_product_subcategory_id) > 1) AS failed
    FROM campaign_subcategories),
campaign_subcategories_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM marketing_campaigns_2 WHERE outcome = 'kept'))
                     OR (subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM campaign_subcategories_1),
orderitems_1 AS (
    SELECT *, orderitem_id IS NULL
        OR order_id IS NULL
        OR product_id IS NULL
        OR quantity IS NULL
        OR supplier_id IS NULL
        OR subtotal IS NULL
        OR discount IS NULL
        OR ingested_at IS NULL
        OR (orderitem_id IS NOT NULL AND count(*) OVER (PARTITION BY orderitem_id) > 1) AS failed
    FROM (SELECT * FROM orderitems QUALIFY row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) = 1)),
orderitems_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders_2 WHERE outcome = 'kept'))
                     OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_2 WHERE outcome = 'kept'))
                     OR (supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM product_suppliers_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM orderitems_1),
product_returns_1 AS (
    SELECT *, return_id IS NULL
        OR order_id IS NULL
        OR product_id IS NULL
        OR return_date IS NULL
        OR reason IS NULL
        OR amount_refunded IS NULL
        OR ingested_at IS NULL
        OR (return_id IS NOT NULL AND count(*) OVER (PARTITION BY return_id) > 1) AS failed
    FROM (SELECT DISTINCT * FROM product_returns)),
product_returns_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders_2 WHERE outcome = 'kept'))
                     OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM product_returns_1),
product_ratings_1 AS (
    SELECT *, customerproductrating_id IS NULL
        OR customer_id IS NULL
        OR product_id IS NULL
        OR ratings IS NULL
        OR review IS NULL
        OR sentiment IS NULL
        OR ingested_at IS NULL
        OR (customerproductrating_id IS NOT NULL AND count(*) OVER (PARTITION BY customerproductrating_id) > 1)
        OR coalesce(sentiment NOT IN ('good', 'bad'), false) AS failed
    FROM (SELECT DISTINCT * FROM product_ratings)),
product_ratings_2 AS (
    SELECT *, CASE WHEN failed THEN 'failed'
                   WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers_2 WHERE outcome = 'kept'))
                     OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_2 WHERE outcome = 'kept')) THEN 'orphaned' ELSE 'kept' END AS outcome
    FROM product_ratings_1)
SELECT 'shop_orders' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM shop_orders_2
UNION ALL
SELECT 'orderitems' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM orderitems_2
UNION ALL
SELECT 'shoppers' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM shoppers_2
UNION ALL
SELECT 'products' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM products_2
UNION ALL
SELECT 'product_subcategories' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM product_subcategories_2
UNION ALL
SELECT 'product_suppliers' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM product_suppliers_2
UNION ALL
SELECT 'payment_methods' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM payment_methods_2
UNION ALL
SELECT 'marketing_campaigns' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM marketing_campaigns_2
UNION ALL
SELECT 'campaign_subcategories' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM campaign_subcategories_2
UNION ALL
SELECT 'product_returns' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM product_returns_2
UNION ALL
SELECT 'product_ratings' AS table_name, count(*) AS current_rows, count(*) FILTER (outcome = 'failed') AS failed_rows,
       count(*) FILTER (outcome = 'orphaned') AS orphaned_rows, count(*) FILTER (outcome = 'kept') AS kept_rows FROM product_ratings_2
