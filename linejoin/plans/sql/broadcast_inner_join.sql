-- Every (order row, product row) pair with equal non-null pid.
SELECT o.id, o.order_date, o.pid, p.name, p.price, o.num
FROM order_records o JOIN product_records p ON o.pid = p.pid
