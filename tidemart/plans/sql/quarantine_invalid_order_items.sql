WITH items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderitem_id ORDER BY ingested_at DESC) AS rn
        FROM orderitems) WHERE rn = 1),
flags AS (
    SELECT orderitem_id,
           (order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR supplier_id IS NULL OR subtotal IS NULL OR discount IS NULL) AS null_field,
           coalesce(quantity < 1, false) AS bad_quantity,
           coalesce(discount < 0 OR discount > 1, false) AS bad_discount,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) AS unknown_order,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS unknown_product,
           supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM product_suppliers) AS unknown_supplier
    FROM items)
SELECT orderitem_id, concat_ws(',',
        CASE WHEN null_field THEN 'null_field' END, CASE WHEN bad_quantity THEN 'bad_quantity' END,
        CASE WHEN bad_discount THEN 'bad_discount' END, CASE WHEN unknown_order THEN 'unknown_order' END,
        CASE WHEN unknown_product THEN 'unknown_product' END, CASE WHEN unknown_supplier THEN 'unknown_supplier' END) AS reasons
FROM flags
WHERE null_field OR bad_quantity OR bad_discount OR unknown_order OR unknown_product OR unknown_supplier
