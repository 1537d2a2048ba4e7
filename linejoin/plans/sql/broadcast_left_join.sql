-- Every order row with its pid's kept product (least name, then price, nulls last) or nulls.
WITH kept AS (
  SELECT pid, name, price FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM product_records)
  WHERE rn = 1)
SELECT o.id, o.order_date, o.pid, k.name, k.price, o.num
FROM order_records o LEFT JOIN kept k ON o.pid = k.pid
