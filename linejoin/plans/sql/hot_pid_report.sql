-- The 20 pids with the most order rows, ties by smaller pid, with their share of all rows.
WITH c AS (SELECT pid, count(*) AS n_orders FROM order_records WHERE pid IS NOT NULL GROUP BY pid),
     t AS (SELECT count(*) AS total FROM order_records)
SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, pid ASC) AS INTEGER) AS rank, pid, n_orders,
       n_orders / total AS share
FROM c, t
ORDER BY n_orders DESC, pid ASC
LIMIT 20
