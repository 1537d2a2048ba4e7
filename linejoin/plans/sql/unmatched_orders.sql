-- Order rows whose pid is null or names no product.
SELECT id, order_date, pid, num FROM order_records o
WHERE o.pid IS NULL OR NOT EXISTS (SELECT 1 FROM product_records p WHERE p.pid = o.pid)
