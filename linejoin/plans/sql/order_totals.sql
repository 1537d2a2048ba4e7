-- Rows, products, units and amount of every order.
WITH kept AS (
  SELECT pid, name, price FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM product_records)
  WHERE rn = 1)
SELECT o.id, count(*) AS n_rows, count(DISTINCT o.pid) AS n_products, CAST(coalesce(sum(o.num), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(CAST(k.price AS DECIMAL(38, 0)) * o.num), 0) AS DECIMAL(38, 0)) AS amount,
  count(*) FILTER (WHERE k.price IS NULL OR o.num IS NULL) AS n_unpriced
FROM order_records o LEFT JOIN kept k ON o.pid = k.pid
WHERE o.id <> -1 GROUP BY o.id
