-- Orders and products stacked, labelled by source.
SELECT 'order' AS kind, pid, id, order_date, num, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS INTEGER) AS price
FROM order_records
UNION ALL
SELECT 'product', pid, NULL, NULL, NULL, name, price FROM product_records
