-- Product rows whose pid no order names.
SELECT pid, name, price FROM product_records p
WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.pid = p.pid)
