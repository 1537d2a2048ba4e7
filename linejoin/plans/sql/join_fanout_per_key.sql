-- Per pid on both sides: order rows, product rows and inner-join pairs.
WITH o AS (SELECT pid, count(*) AS n_orders FROM order_records WHERE pid IS NOT NULL GROUP BY pid),
     p AS (SELECT pid, count(*) AS n_products FROM product_records WHERE pid IS NOT NULL GROUP BY pid)
SELECT o.pid, n_orders, n_products, n_orders * n_products AS n_pairs FROM o JOIN p USING (pid)
